"""Test exact recovery of URL-encoded and array-wrapped records, using synthetic malformed data."""

import json
from urllib.parse import quote, quote_plus

from streamlayers.plans.log_detail import log_quarantine_recover
from tests.warehouse import message, record, collect_sorted_tuples, write_tables


def test_recovers_only_url_encoded_and_array_wrapped_records(spark, tmp_path):
    text = json.dumps(
        record("a", page={"keyword": "50% off + é"}), ensure_ascii=False, indent=1
    )
    recoverable = [quote(text), quote_plus(text), f" [{text}]\n"]
    ignored = [
        text,
        text[:-3],
        quote(text)[:-2],
        f"[{text},{text}]",
        "[{}]",
        "[]",
        "100%",
        "",
        None,
    ]
    log = [message(seq, value) for seq, value in enumerate(recoverable + ignored)]

    recovered = log_quarantine_recover(spark, write_tables(tmp_path, ods_base_log=log))

    assert collect_sorted_tuples(recovered, "seq", "wrapping", "value") == [
        (0, "url_encoded", text),
        (1, "url_encoded", text),
        (2, "array", text),
    ]
