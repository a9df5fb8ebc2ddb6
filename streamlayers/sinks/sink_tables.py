"""Schemas of the sink tables that routing rules send changes to."""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from hashlib import sha256

from pyspark.sql import Column, Row
from pyspark.sql.functions import array, col, lit, map_from_arrays

from streamlayers.functions.names import storage_name

MAX_NAME_LENGTH = 100


@dataclass(frozen=True)
class SinkTable:
    """A sink table definition with the columns listed in its rules. All columns are strings."""

    name: str
    columns: tuple[str, ...]
    key_column: str
    options: str = ""

    @property
    def identifier(self) -> str:
        """The table's name in the catalog, hashed if it is too long for a catalog or folder."""
        safe_name = storage_name(self.name)
        return (
            safe_name
            if len(safe_name) <= MAX_NAME_LENGTH
            else f"t_{sha256(safe_name.encode()).hexdigest()}"
        )

    @property
    def folder(self) -> str:
        return f"table-{self.identifier}"

    def with_columns(self, new_columns: Iterable[str]) -> "SinkTable":
        return replace(
            self, columns=tuple(dict.fromkeys([*self.columns, *new_columns]))
        )

    def column_definitions(self) -> list[str]:
        return [f"`{storage_name(column)}` STRING" for column in self.columns]

    def cells_to_columns(self) -> list[Column]:
        """Extract the table's columns from a routed change's ``cells`` map."""
        cells = col("cells")
        return [cells[name].alias(storage_name(name)) for name in self.columns]

    def columns_to_cells(self) -> Column:
        """Convert a stored row to a string map keyed by the column names used in the rules."""
        names = map(lit, self.columns)
        values = map(storage_name, self.columns)
        return map_from_arrays(array(*names), array(*values)).cast(
            "MAP<STRING, STRING>"
        )


def build_sink_tables(rules: Iterable[Row]) -> list[SinkTable]:
    """Build sink tables from parsed rules. A table's first rule defines it; others add columns."""
    tables: dict[str, SinkTable] = {}
    for rule in rules:
        new_table = SinkTable(
            rule.sink_table, (), rule.key_column, rule.sink_extend or ""
        )
        tables[rule.sink_table] = tables.get(rule.sink_table, new_table).with_columns(
            rule.listed
        )
    return list(tables.values())
