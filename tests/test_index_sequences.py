"""Check an index and its export against a reference dict over random sequences of operations."""

import random
from dataclasses import dataclass, field

import pytest

from tests.support import create_changes_df, column, create_items_df, create_records_df
from veiljoin import (
    Index,
    IndexSettings,
    Secret,
    apply_changes,
    apply_delta,
    clear,
    compact,
    export_index,
    matches,
    remove,
    replace_contents,
    upsert,
    write_delta,
)
from veiljoin.operators import maintenance
from veiljoin.operators.audits import verify_shards
from veiljoin.operators.sync import sync_to_snapshot
from veiljoin.operators.tokens import token_table
from veiljoin.storage import index as index_module
from veiljoin.storage.scratch import scratch_path

ITEMS = [f"item{number}" for number in range(24)]


@dataclass
class Sender:
    """Applies each operation to both the index and a reference dict of its expected contents."""

    index: Index
    rng: random.Random
    expected: dict = field(default_factory=dict)
    change_id: int = 0

    def _some_labels(self):
        items = self.rng.sample(ITEMS, self.rng.choice([0, 1, 6, 20]))
        return {item: f"v{self.rng.randrange(3)}" for item in items}

    def _table(self, rows):
        return rows if self.index.settings.labeled else rows.drop("label")

    def _records(self, labels):
        return self._table(create_records_df(self.index.spark, labels))

    def upsert(self):
        labels = self._some_labels()
        self.expected |= labels
        return upsert(self.index, self._records(labels)).index

    def remove(self):
        to_remove = self._some_labels()
        self.expected = {
            item: label
            for item, label in self.expected.items()
            if item not in to_remove
        }
        return remove(
            self.index, create_items_df(self.index.spark, to_remove), strict=False
        ).index

    def apply_changes(self):
        changes = []
        for item, label in self._some_labels().items():
            self.change_id += 1
            changes.append(
                (self.change_id, self.rng.choice(["upsert", "remove"]), item, label)
            )
            self.expected.pop(item, None)
            self.expected |= {item: label} if changes[-1][1] == "upsert" else {}
        return apply_changes(
            self.index, self._table(create_changes_df(self.index.spark, changes))
        ).index

    def replace(self):
        self.expected = self._some_labels()
        return replace_contents(self.index, self._records(self.expected))

    def sync(self):
        self.expected, edits_path = self._some_labels(), scratch_path(
            self.index.spark, "edits"
        )
        return sync_to_snapshot(self.index, self._records(self.expected), edits_path)[0]

    def compact(self):
        return compact(self.index, forget_removals=self.rng.random() < 0.5)

    def clear(self):
        self.expected = {}
        return clear(self.index)


def run_sequence(spark, folder, settings, seed):
    secret = Secret.generate()
    rng = random.Random(seed)
    sender = Sender(Index.new(spark, f"{folder}/index", secret, settings), rng)
    tokens_df = token_table(create_items_df(spark, ITEMS), secret)
    export = export_index(sender.index, f"{folder}/export")

    operations = [
        sender.upsert,
        sender.remove,
        sender.apply_changes,
        sender.compact,
        sender.sync,
    ]
    operations += [rng.choice([sender.replace, sender.clear])]
    for step, operation in enumerate(
        [sender.upsert, *rng.sample(operations, len(operations))]
    ):
        previous_index, sender.index = sender.index, operation().reopen()
        write_delta(previous_index, sender.index, f"{folder}/delta{step}")
        export = apply_delta(export, f"{folder}/delta{step}")

        num_columns = 2 if settings.labeled else 1
        expected = sorted(pair[:num_columns] for pair in sender.expected.items())
        for snapshot in (sender.index, export):
            assert (
                sorted(matches(tokens_df, snapshot).collect()) == expected
            ), operation.__name__
            assert snapshot.key_count == len(expected), operation.__name__
    for snapshot in (sender.index, export):
        assert set(column(verify_shards(snapshot), "status")) <= {"ok"}


@pytest.mark.parametrize(
    ("rows_per_file", "settings"),
    [
        (0.5, IndexSettings(label_width=2, token_bits=80)),
        (1000, IndexSettings(routing="digest", compressed=True)),
    ],
)
def test_index_and_export_match_reference_dict_after_each_operation(
    spark, folder, monkeypatch, rows_per_file, settings
):
    """With rows_per_file below 1, segments of different sizes get different token ranges."""
    monkeypatch.setattr(maintenance, "MAX_SEGMENTS", 2)
    monkeypatch.setattr(index_module, "ROWS_PER_FILE", rows_per_file)
    run_sequence(spark, folder, settings, seed=settings.routing)
