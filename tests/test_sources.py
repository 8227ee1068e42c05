"""Tests for file format readers and writers. All malformed lines and files are synthetic."""

import csv
import io
import itertools
from pathlib import Path

import numpy as np
import pytest

from tests.odd_tables import npy_bytes
from tests.support import (
    assert_same_rows,
    column,
    pairs,
    create_records_df,
    session_settings,
)
from veiljoin.errors import InvalidRecordsError
from veiljoin.sources import formats, npy_vectors
from veiljoin.sources.csv_records import (
    convert_csv_to_parquet,
    parse_csv_lines,
    read_csv_records,
)
from veiljoin.sources.custom import read_custom
from veiljoin.sources.files import write_files
from veiljoin.sources.generator import TrialSets, read_trial_sets, write_trial_sets
from veiljoin.sources.json_records import read_json_records
from veiljoin.sources.remote import read_remote
from veiljoin.sources.text import read_numbered_lines
from veiljoin.storage.stores import connection_settings
from veiljoin.storage.tables import create_literal_df


def _generate_strings(alphabet):
    """Return all strings of up to three characters from the given alphabet."""
    return [
        "".join(chars)
        for n in range(4)
        for chars in itertools.product(alphabet, repeat=n)
    ]


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_special_characters_round_trip_with_requested_file_count(
    spark, folder, file_format
):
    strings = _generate_strings('a ,"\\\n\r\t\0#\ufeff ')
    records_df = create_records_df(spark, zip(strings, reversed(strings)))
    formats.write(records_df, file_format, f"{folder}/out", file_count=3)
    assert len(list(Path(folder).glob("out/part-*"))) == 3
    options = {"multiLine": "true"} if file_format == "csv" else {}
    loaded_df = formats.read(
        spark, file_format, [f"{folder}/out"], records_df.schema, **options
    )
    assert_same_rows(loaded_df.fillna("").collect(), records_df.collect())


def test_csv_without_schema_is_read_as_strings(spark, tmp_path):
    (tmp_path / "keys.csv").write_text("item,label\r\n007,1e5\r\n")
    assert pairs(formats.read(spark, "csv", tmp_path)) == {"007": "1e5"}


def test_large_csv_is_split_into_partitions_and_unclosed_quote_drops_no_rows(
    spark, tmp_path
):
    lines = ["item,label", 'a,"open', *(f"{i},x" for i in range(500))]
    (tmp_path / "keys.csv").write_text("\n".join(lines))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        df = formats.read(spark, "csv", tmp_path).selectExpr(
            "*", "spark_partition_id() AS task"
        )
        assert df.count() == 501 and len(set(column(df, "task"))) > 4


def test_reordered_header_is_quarantined_or_raises_in_strict_mode(spark, tmp_path):
    (file := tmp_path / "in.csv").write_text("label,item,seq\nx,a,1\n")
    assert pairs(read_csv_records(spark, file, quarantine=f"{tmp_path}/q")) == {
        "x": "a"
    }
    assert column(spark.read.parquet(f"{tmp_path}/q"), "reject_reason") == [
        "reordered_header"
    ]
    with pytest.raises(InvalidRecordsError, match="label,item,seq"):
        read_csv_records(spark, file, strict=True)


def test_rejects_unknown_formats_and_missing_paths(spark, folder):
    with pytest.raises(ValueError):
        formats.read(spark, "pickle", folder)
    with pytest.raises(ValueError):
        formats.write(spark.range(1), "pickle", folder)
    for file_format in formats.READ_FORMATS:
        with pytest.raises(FileNotFoundError):
            formats.read(spark, file_format, [folder, f"{folder}/absent"])


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_parse_csv_lines_round_trips_stdlib_writer_output(spark, quoting):
    strings = _generate_strings('a ,"\\') + ['"' * 30_000]
    rows = list(zip(strings, reversed(strings), itertools.count(-5)))
    csv.writer(buffer := io.StringIO(), quoting=quoting).writerows(
        [("item", "label", "seq"), *rows]
    )
    lines_df = create_literal_df(
        spark, [(line,) for line in buffer.getvalue().splitlines()], "line string"
    )
    assert_same_rows(
        parse_csv_lines(lines_df).drop("line").collect(), [(*row, None) for row in rows]
    )


def test_csv_to_parquet_applies_types_and_quarantines_each_malformed_line(
    spark, tmp_path
):
    invalid_lines = {
        '"open,1': "bad_quoting",
        'a"b,1': "bad_quoting",
        "a": "wrong_field_count",
        "a,x": "bad_n",
    }
    (tmp_path / "in.csv").write_text("\n".join(["key,n", *invalid_lines, "007,1.5"]))
    converted_df = convert_csv_to_parquet(
        spark,
        tmp_path / "in.csv",
        f"{tmp_path}/out",
        {"n": "double"},
        quarantine=f"{tmp_path}/q",
    )
    assert pairs(converted_df, "key", "n") == {"007": 1.5}
    rejected_df = spark.read.parquet(f"{tmp_path}/q")
    assert pairs(rejected_df, "line", "reject_reason") == invalid_lines
    assert all(file.endswith("/in.csv") for file in column(rejected_df, "file"))


def test_json_line_must_contain_exactly_one_object(spark, tmp_path):
    valid_lines = [
        '{"seq":1,"seq":2,"item":123456789012345678901,"label":{"a": [1, 2]}}',
        "{}",
    ]
    invalid_lines = dict.fromkeys(
        ["[{}]", "{} {}", "{},{}", "null", '{"item":'], "not_one_object"
    )
    invalid_lines |= dict.fromkeys(['{"seq":1.0}', '{"seq":"1"}'], "bad_seq")
    (tmp_path / "in.jsonl").write_text(
        "\n".join([*valid_lines, "", " ", *invalid_lines])
    )
    records_df = read_json_records(
        spark, tmp_path / "in.jsonl", quarantine=f"{tmp_path}/q"
    )
    expected = [("123456789012345678901", '{"a":[1,2]}', 2), (None, None, None)]
    assert_same_rows(records_df.drop("file").collect(), expected)
    assert (
        pairs(spark.read.parquet(f"{tmp_path}/q"), "line", "reject_reason")
        == invalid_lines
    )


def test_json_numbers_preserve_source_text(spark, tmp_path):
    numbers = [
        "1e5",
        "1.50",
        "-0",
        "-0.0E+00",
        "12345678901234567890.5",
        "1e999",
        "9" * 2000,
    ]
    valid_lines = [
        f'{{"item": {n} ,"label":[{n}, {{"1": "\\" {n}"}}],"seq":-0}}' for n in numbers
    ]
    invalid_lines = [
        '{"item":01}',
        '{"item":1.}',
        '{"item":-}',
        '{"item":1 2}',
        "{1:2}",
        '{"item":+1}',
    ]
    long_line = '{"item":"7","label":"' + '\\"1' * 50_000 + '"}'
    (tmp_path / "in.jsonl").write_text(
        "\n".join([*valid_lines, *invalid_lines, long_line])
    )
    expected = [(n, f'[{n},{{"1":"\\" {n}"}}]', 0) for n in numbers] + [
        ("7", '"1' * 50_000, None)
    ]
    assert_same_rows(
        read_json_records(spark, tmp_path).drop("file").collect(), expected
    )


def test_byte_order_mark_is_preserved_at_any_position(spark, tmp_path):
    contents = {
        "a": "\ufeffone\n\ufefftwo\n" * 99,
        "b": "\ufeff\ufeff\r\nx",
        "c": "no\n\ufeff\n",
    }
    for name, text in contents.items():
        (tmp_path / name).write_bytes(text.encode())
    expected = [
        (name, *line)
        for name in contents
        for line in enumerate(contents[name].splitlines(), 1)
    ]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        text_df = formats.read(spark, "text", tmp_path).selectExpr(
            "right(file, 1)", "line"
        )
        numbered_df = read_numbered_lines(spark, tmp_path)
    assert_same_rows(text_df.collect(), [(name, line) for name, _, line in expected])
    assert_same_rows(
        numbered_df.selectExpr("right(file, 1)", "line_no", "line").collect(), expected
    )


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    lines = [f"{line_no}\ralone" if line_no % 3 else "" for line_no in range(1, 500)]
    (tmp_path / "long.txt").write_bytes("\r\n".join(lines).encode())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        numbered_df = read_numbered_lines(spark, tmp_path)
    assert pairs(numbered_df, "line_no", "line") == dict(enumerate(lines, 1))
    assert (
        min(column(read_numbered_lines(spark, tmp_path, header=True), "line_no")) == 2
    )


def test_unreadable_npy_files_are_reported_and_never_unpickled(spark, tmp_path):
    class PicklePayload:
        def __reduce__(self):
            return Path.touch, (tmp_path / "sprung",)

    valid_bytes = npy_bytes(np.asfortranarray([[1, 2], [3, 4]], dtype=">i2"))
    unreadable_files = {
        "empty": b"",
        "bad_header": b"junk",
        "truncated": valid_bytes[:-1],
        "wrong_shape": npy_bytes(np.zeros((1, 1, 1), int)),
        "wrong_element_type": npy_bytes(np.array([PicklePayload()])),
    }
    files_df = create_literal_df(
        spark,
        [("good", valid_bytes), *unreadable_files.items()],
        "name string, content binary",
    )
    assert write_files(files_df, f"{tmp_path}/some arrays") == 6
    vectors_df = formats.read(
        spark, "npy", tmp_path / "some arrays", unreadable_path=f"{tmp_path}/q"
    )
    assert pairs(vectors_df, "row_no", "values") == {0: [1, 2], 1: [3, 4]}
    reject_reasons = pairs(spark.read.parquet(f"{tmp_path}/q"), "file", "reject_reason")
    assert sorted(Path(file).name for file in reject_reasons) == sorted(
        unreadable_files
    )
    assert all(Path(file).name == reason for file, reason in reject_reasons.items())
    assert not (tmp_path / "sprung").exists()


def test_written_npy_files_load_in_numpy_and_invalid_vectors_are_reported(
    spark, tmp_path
):
    vectors = {1: [1, 2], 2: [3, 4], 3: [5], 4: None, 5: [], 6: [None]}
    vectors_df = create_literal_df(
        spark, list(vectors.items()), "id long, words array<bigint>"
    )
    column_options = {"id_column": "id", "vector_column": "words"}
    formats.write(
        vectors_df,
        "npy",
        f"{tmp_path}/out",
        rejected_path=f"{tmp_path}/q",
        **column_options,
    )
    loaded_vectors = {}
    for file in tmp_path.glob("out/*.ids.npy"):
        matrix = np.load(str(file).replace(".ids.", ".values."), allow_pickle=False)
        loaded_vectors |= zip(np.load(file).tolist(), matrix.tolist())
    assert loaded_vectors == {1: [1, 2], 2: [3, 4], 3: [5]}
    reject_reasons = pairs(spark.read.parquet(f"{tmp_path}/q"), "id", "reject_reason")
    assert reject_reasons == {4: "null_vector", 5: "empty_vector", 6: "null_element"}


def test_write_npy_raises_when_file_count_is_too_low(spark, folder, monkeypatch):
    monkeypatch.setattr(npy_vectors, "VALUES_PER_FILE", 10)
    vectors_df = spark.range(15).selectExpr("id", "array(id, id) AS words")
    with pytest.raises(ValueError, match="at least 3 files"):
        npy_vectors.write_npy(vectors_df, f"{folder}/out", "id", "words", file_count=2)


def test_custom_reader_receives_each_file_and_options(spark, tmp_path):
    def read_chunks(stream, size):
        return enumerate(iter(lambda: stream.read(size), b""))

    (tmp_path / "one").write_bytes(b"abcde")
    (tmp_path / "two").write_bytes(b"xy")
    chunks_df = read_custom(
        spark, tmp_path, read_chunks, "place int, piece binary", size=2
    )
    assert sorted(chunks_df.collect()) == [
        (0, b"ab"),
        (0, b"xy"),
        (1, b"cd"),
        (2, b"e"),
    ]


def test_credentials_do_not_leak_into_query_plan_or_session_config(spark, folder):
    # Fake credential.
    credential = "not-a-real-key-123"
    spark.range(3).write.parquet(f"{folder}/table")
    remote_df = read_remote(
        spark, f"file://{folder}/table", {"fs.s3a.secret.key": credential}
    )
    assert remote_df.count() == 3
    assert credential not in remote_df._jdf.queryExecution().toString() + str(
        spark.conf.getAll
    )
    assert spark._jsc.hadoopConfiguration().get("fs.s3a.secret.key") is None

    assert connection_settings(
        "abfss://box@store.example/t", {"account_key": credential}
    ) == {
        "fs.azure.account.key.store.example": credential,
        "fs.abfss.impl.disable.cache": "true",
    }
    invalid_cases = [
        (folder, {}),
        (f"s3a://me:{credential}@b/t", {}),
        ("gs://b/t", {"typo": credential}),
    ]
    for uri, options in invalid_cases:
        with pytest.raises(ValueError) as exc_info:
            connection_settings(uri, options)
        assert credential not in str(exc_info.value)


@pytest.mark.parametrize(
    ("sender", "receiver", "overlap"), [(50, 7, 0), (7, 50, 7), (9000, 9000, 11)]
)
def test_trial_sets_have_distinct_items_and_exact_overlap(
    spark, sender, receiver, overlap
):
    trial_sets = TrialSets(sender, receiver, overlap, item_length=5)
    sender_items, receiver_items = (
        set(column(generate(spark), "item"))
        for generate in (trial_sets.sender, trial_sets.receiver)
    )
    assert (
        len(sender_items),
        len(receiver_items),
        len(sender_items & receiver_items),
    ) == (sender, receiver, overlap)
    assert all(
        len(item) == 5 and item.isalpha() for item in sender_items | receiver_items
    )


@pytest.mark.parametrize("length", [6, 8, 9, 200])
def test_trial_items_and_labels_have_requested_length(spark, length):
    rows = (
        TrialSets(30, 0, 0, label_length=length, item_length=length)
        .sender(spark)
        .collect()
    )
    assert {len(text) for row in rows for text in row} == {length}


def test_trial_files_are_deterministic_per_seed_and_only_sender_has_header(
    spark, tmp_path
):
    def write_and_read(name, **trial_options):
        write_trial_sets(
            spark, TrialSets(20, 10, 5, **trial_options), f"{tmp_path}/{name}"
        )
        part_files = sorted(tmp_path.glob(f"{name}/*/part-*"))
        first_lines = [
            file.read_text().partition("\n")[0]
            for file in (part_files[0], part_files[-1])
        ]
        return first_lines, set(read_trial_sets(spark, f"{tmp_path}/{name}").collect())

    (query_line, header), rows = write_and_read("one", label_length=3)
    assert header == "item,label" and len(query_line) == 64 and len(rows) == 30
    assert write_and_read("same", label_length=3)[1] == rows
    (_, header), reseeded_rows = write_and_read("other", seed=1)
    assert header == "item" and not {row.item for row in reseeded_rows} & {
        row.item for row in rows
    }
    with pytest.raises(ValueError):
        TrialSets(5, 3, 4)
