"""Write-ahead journal for multi-table commits, so that a crash cannot leave tables inconsistent.

Changes are staged first. Writing a small *intent* file commits them, and only then are they applied to the tables.
The next writer completes any partially applied intent before doing anything else. A job that fails before
writing its intent leaves the tables unchanged.
"""

import json
from collections.abc import Callable, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from daymark.runtime import run_concurrently
from daymark.storage.files import Folder
from daymark.storage.tables import Table
from daymark.storage.warehouse import Warehouse

# The function passed to ``Table.merge`` when applying staged rows, or None to append them.
# Merges are upserts: staged rows must have unique keys, and replace any existing rows with the same key.
Combine = Callable[[DataFrame, DataFrame], DataFrame] | None


class Journal:
    """A log of numbered intents to change ``targets``. Each intent checkpoints the caller's ``state``."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        targets: Mapping[Table, Combine],
        state: Any = None,
    ):
        self._warehouse = warehouse
        self._name = f"journals/{name}"
        self._folder = Folder(warehouse.spark, warehouse.path(self._name))
        self._targets = {
            warehouse.name_of(table): (table, merge_func)
            for table, merge_func in targets.items()
        }
        self._staged: set[str] = set()
        self.number = self._folder.highest_number("intents")
        self._intent = dict(tables=[], state=state)
        if self.number:
            self._intent = self._read_intent(self.number)

    @property
    def state(self) -> Any:
        return self._intent["state"]

    def is_complete(self) -> bool:
        """Return whether the latest intent is fully applied. Earlier intents always are."""
        return not self._intent["tables"] or self._folder.exists(
            f"completed/{self.number}"
        )

    def has_staged(self, intent_number: int, table: Table) -> bool:
        """Return whether the given intent included staged changes for ``table``."""
        return (
            self._warehouse.name_of(table) in self._read_intent(intent_number)["tables"]
        )

    def stage(self, table: Table, df: DataFrame) -> DataFrame:
        """Write ``df`` to the staging table for ``table`` and return the staged rows."""
        table_name = self._warehouse.name_of(table)
        self._staged.add(table_name)
        return self._staging(table_name).replace(df)

    def commit(self, state: Any) -> None:
        """Commit the staged changes by writing an intent, then apply them to the target tables."""
        intent = dict(tables=sorted(self._staged), state=state)
        self._folder.publish_text(f"intents/{self.number + 1}.json", json.dumps(intent))
        self.number, self._intent, self._staged = self.number + 1, intent, set()
        self.complete()

    def complete(self) -> None:
        """Apply any pending changes from the latest intent. Must be called before staging new changes."""
        if not self.is_complete():
            run_concurrently(
                self._warehouse.spark,
                *(partial(self._hand_over, name) for name in self._intent["tables"]),
            )
            self._folder.publish_text(f"completed/{self.number}", "")

    def _read_intent(self, intent_number: int) -> dict:
        return json.loads(self._folder.read_text(f"intents/{intent_number}.json"))

    def _hand_over(self, table_name: str) -> None:
        (table, merge_func), commit_label = (
            self._targets[table_name],
            f"{self._name}/{self.number}",
        )
        if commit_label in table.labels():
            return
        if merge_func:
            table.merge(
                self._staging(table_name).read(),
                merge_func,
                [commit_label],
                replacing=True,
            )
        else:
            table.append(self._staging(table_name).read(), [commit_label])

    def _staging(self, table_name: str) -> Table:
        return self._warehouse.table(f"{self._name}/staged/{table_name}")
