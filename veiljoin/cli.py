"""Private matching between two parties that share nothing but folders.

The sender runs: secret, build, export, answer, and later update, verify and relocate.
A receiver runs: secret, request, match.
"""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame

from veiljoin.errors import StaleVersionError
from veiljoin.operators.audits import verify_shards
from veiljoin.operators.build import build_index
from veiljoin.operators.exchange import Receiver, answer_request
from veiljoin.operators.export import export_index, relocate_index
from veiljoin.operators.lookup import matches
from veiljoin.operators.maintenance import apply_changes
from veiljoin.operators.records import infer_label_width, project_records
from veiljoin.secret import Secret
from veiljoin.session import build_session
from veiljoin.settings import IndexSettings
from veiljoin.sources import formats
from veiljoin.sources.csv_records import read_csv_records
from veiljoin.sources.json_records import read_json_records
from veiljoin.storage.index import Index
from veiljoin.storage.scratch import scratch_path
from veiljoin.storage.stores import Options
from veiljoin.storage.tables import quarantine_rows, optional_subfolder

_TABLE_FORMATS = ("parquet", "csv", "json")
_LINE_READERS = {
    "csv": partial(read_csv_records, strict=True),
    "json": read_json_records,
}
_ORDER_COLUMNS = ("seq", "change_id")
_EXPECTED_ERRORS = (OSError, ValueError, LookupError, StaleVersionError)


def _read(args: argparse.Namespace, *required_columns: str) -> DataFrame:
    """Read the input table. Text formats are parsed strictly; only malformed lines are dropped."""
    spark = build_session()
    df = formats.read(spark, args.format, args.input)
    if missing_columns := [name for name in required_columns if name not in df.columns]:
        raise ValueError(
            f"the input lacks the columns {missing_columns}; it has {df.columns}"
        )
    if args.format not in _LINE_READERS:
        return df
    ddl_fields = (
        f"`{n}` {'bigint' if n in _ORDER_COLUMNS else 'string'}" for n in df.columns
    )
    malformed_path = scratch_path(spark, "malformed")
    records_df = _LINE_READERS[args.format](
        spark, args.input, ", ".join(ddl_fields), quarantine=malformed_path
    )
    malformed_df = spark.read.parquet(malformed_path).select(
        "file", "line", "reject_reason"
    )
    if malformed_count := malformed_df.count():
        quarantine_rows(malformed_df, optional_subfolder(args.quarantine, "lines"))
        print(f"veiljoin: left out {malformed_count} malformed lines", file=sys.stderr)
    return records_df


def _get_quarantine_path(args: argparse.Namespace) -> str | None:
    return optional_subfolder(args.quarantine, "records")


def _load_options(path: str | None) -> Options:
    """Load connection options from a file, since CLI arguments are visible to other users."""
    return json.loads(Path(path).read_text()) if path else None


def _open_index(args: argparse.Namespace, sender_secret: Secret | None = None) -> Index:
    return Index.open(
        build_session(),
        args.index,
        sender_secret,
        options=_load_options(args.index_options),
    )


def secret(args: argparse.Namespace) -> None:
    """Write a new random secret to a local file."""
    Secret.generate().save(args.secret_file)


def build(args: argparse.Namespace) -> None:
    """Sender: build an index from a table of item and, optionally, label and seq."""
    input_df = _read(args, "item")
    records_df = project_records(
        input_df, **{n: n for n in ("item", "label", "seq") if n in input_df.columns}
    )
    if args.settings:
        settings = IndexSettings.load(input_df.sparkSession, args.settings)
    else:
        settings = IndexSettings(
            infer_label_width(records_df) if "label" in records_df.columns else 0
        )
    sender_secret = Secret.load(args.secret_file)
    index = build_index(
        records_df,
        args.index,
        sender_secret,
        settings,
        quarantine=_get_quarantine_path(args),
    )
    print(f"stored {index.key_count} keys with {index.settings}")


def update(args: argparse.Namespace) -> None:
    """Sender: merge a table of change_id, op, item and any label into an index."""
    changes_df = _read(args, "change_id", "op", "item")
    index = _open_index(args, Secret.load(args.secret_file))
    updated = apply_changes(
        index, changes_df, quarantine=_get_quarantine_path(args)
    ).index
    print(f"version {updated.version} has {updated.key_count} keys")


def export(args: argparse.Namespace) -> None:
    """Sender: publish the read-only copy of an index that receivers may hold."""
    options = _load_options(args.output_options)
    exported = export_index(
        _open_index(args), args.output, token_bits=args.token_bits, options=options
    )
    print(f"exported {exported.key_count} keys")


def relocate(args: argparse.Namespace) -> None:
    """Sender: carry an index over to a storage URI, and check the copy."""
    relocated = relocate_index(
        _open_index(args), args.output, _load_options(args.output_options)
    )
    print(
        f"version {relocated.version} with {relocated.key_count} keys is now also in {relocated.path}"
    )


def verify(args: argparse.Namespace) -> int:
    """Read every shard of an index, list the damaged ones, and exit with 1 if there are any."""
    index = _open_index(args)
    corrupt_shards = sorted(verify_shards(index).where("status != 'ok'").collect())
    for shard in corrupt_shards:
        print(f"shard {shard.bucket}: {shard.status}")
    print(
        f"{len(index.shards) - len(corrupt_shards)} of {len(index.shards)} shards are sound"
    )
    return 1 if corrupt_shards else 0


def request(args: argparse.Namespace) -> None:
    """Receiver: blind the items of a table and write the request for the sender."""
    probes_df = project_records(_read(args, "item"), "item")
    receiver = Receiver(
        probes_df.sparkSession, args.session, Secret.load(args.secret_file)
    )
    receiver.blind(probes_df)
    print(f"asked for {receiver.write_request(args.request).count()} items")


def answer(args: argparse.Namespace) -> None:
    """Sender: answer a request without learning its items."""
    sender_secret = Secret.load(args.secret_file)
    answer_request(
        build_session(),
        args.request,
        args.response,
        sender_secret,
        max_items=args.max_items,
    )


def match(args: argparse.Namespace) -> None:
    """Receiver: write the items that an export holds. Without --response, reuse stored tokens."""
    index = _open_index(args)
    receiver = Receiver(index.spark, args.session, Secret.load(args.secret_file))
    tokens_df = (
        receiver.read_response(args.response) if args.response else receiver.tokens()
    )
    formats.write(matches(tokens_df, index), args.format, args.output)


_OPTIONS = {
    "input": {"required": True, "nargs": "+", "help": "files or folders to read"},
    "format": {
        "choices": _TABLE_FORMATS,
        "default": "parquet",
        "help": "format of the table",
    },
    "secret-file": {"required": True, "help": "local file of this party's secret"},
    "index": {"required": True, "help": "folder of the index or export"},
    "output": {"required": True, "help": "new folder to write"},
    "index-options": {
        "help": "local JSON file of connection options, if --index is a URI"
    },
    "output-options": {
        "help": "local JSON file of connection options, if --output is a URI"
    },
    "settings": {
        "help": "JSON file of index settings; by default they are taken from the data"
    },
    "quarantine": {
        "help": "folder for malformed lines and rejected records, with reasons"
    },
    "token-bits": {
        "type": int,
        "help": "shorten tokens to this many bits, from 80 to 128",
    },
    "session": {
        "required": True,
        "help": "the receiver's private folder for this exchange",
    },
    "request": {"required": True, "help": "folder of the blinded request"},
    "response": {"help": "folder of the sender's response"},
    "max-items": {"type": int, "help": "refuse a request with more items than this"},
}
_COMMANDS: dict[Callable[[argparse.Namespace], int | None], tuple[str, ...]] = {
    secret: ("secret-file",),
    build: ("input", "format", "index", "secret-file", "settings", "quarantine"),
    update: ("input", "format", "index", "index-options", "secret-file", "quarantine"),
    export: ("index", "index-options", "output", "output-options", "token-bits"),
    relocate: ("index", "index-options", "output", "output-options"),
    verify: ("index", "index-options"),
    request: ("input", "format", "session", "secret-file", "request", "quarantine"),
    answer: ("request", "response", "secret-file", "max-items"),
    match: (
        "session",
        "secret-file",
        "response",
        "index",
        "index-options",
        "output",
        "format",
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="veiljoin",
        description=__doc__,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, option_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for name in option_names:
            overrides = (
                {"required": True} if (handler, name) == (answer, "response") else {}
            )
            subparser.add_argument(f"--{name}", **_OPTIONS[name] | overrides)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 2 for invalid input."""
    args = _build_parser().parse_args(argv)
    try:
        return args.run(args) or 0
    except _EXPECTED_ERRORS as error:
        print(f"veiljoin: {type(error).__name__}: {error}", file=sys.stderr)
        return 2
