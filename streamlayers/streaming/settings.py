"""Deployment settings for streaming jobs."""

from dataclasses import dataclass, field
from typing import Any

from streamlayers.sources.topics import parse_start_position


def _setting(default: Any, description: str) -> Any:
    return field(default=default, metadata={"help": description})


@dataclass(frozen=True)
class StreamSettings:
    """Source, output and runtime settings for a job. By default, the job runs indefinitely."""

    output: str | None = _setting(
        None, "folder for all outputs; default: a new scratch folder"
    )
    checkpoint: str | None = _setting(
        None, "checkpoint folder; default: inside the output"
    )
    brokers: str | None = _setting(
        None, "Kafka brokers to read topics from and publish them to"
    )
    start_position: str | None = _setting(
        None,
        "where to begin on first start: earliest, latest, a seq, an ISO time, or Kafka offsets as "
        "JSON; default: latest on Kafka, earliest in folders",
    )
    batch_limit: int | None = _setting(
        None, "most files, or Kafka records, per micro-batch"
    )
    until_caught_up: bool = _setting(
        False, "stop once the input present at the start is done"
    )
    checkpoint_seconds: int = _setting(
        10, "time between micro-batches, and so checkpoints"
    )
    max_restarts: int = _setting(2, "how often to restart after a failure")
    restart_delay_seconds: int = _setting(60, "pause before each restart")
    check_order: bool = _setting(
        True, "stop if a file brings a lower seq than one already read"
    )
    state_margin_minutes: int = _setting(
        60,
        "how long expiring state outlasts its horizon; older keys are read from the archive",
    )
    fold_every: int = _setting(
        30, "how many folders a result table has before it is compacted"
    )
    dimension_schema: str | None = _setting(
        None, "catalog schema of the dimension tables"
    )
    echo: bool = _setting(False, "print every message behind a label")

    def __post_init__(self):
        if self.start_position is not None:
            parse_start_position(self.start_position)


# Default for jobs called without settings: process the topic's backlog once and return.
CATCH_UP_SETTINGS = StreamSettings(until_caught_up=True, max_restarts=0)
