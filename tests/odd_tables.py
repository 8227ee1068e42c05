"""Small edge-case versions of every standard table. All content is synthetic test data,
including the deliberately malformed lines, files and messages.
"""

import io
import math
import random
from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.model import bucket

HOT_KEY = "0000000000"
EDGE_CASE_ITEMS = [
    *(None, "", " ", "  ", "007", "7", "1e5", "NULL", "N/A", "Case", "case", "case "),
    *(
        "caf\u00e9",
        "cafe\u0301",
        "a\0",
        "a",
        "#hash",
        'say "hi"',
        "x,y",
        "back\\",
        "two\nlines",
    ),
    *("\U0001f343", "L" * 30_000 + "1", "L" * 30_000 + "2"),
]
EDGE_CASE_LABELS = [
    *(
        None,
        "",
        " ",
        "\0",
        "cut\0here",
        "cut\0there",
        "cut",
        "cut\0",
        "x" * 64,
        "x" * 65,
    ),
    *(
        "\u00e9" * 32,
        "\u00e9" * 33,
        "x" + "\u4e2d" * 22,
        "y" * 1100,
        "cr\r\nlf",
        "cr\ralone",
    ),
    *('"', '\\"', "NULL", "0012"),
]
PLAIN_ITEMS = [f"key{i}" for i in range(60)]

_INT = pa.int32()
_LONG = pa.int64()
_TEXT = pa.string()
_BYTES = pa.binary()
_DOUBLE = pa.float64()
_TIME = pa.timestamp("us", "UTC")
_SLOTS = pa.list_(pa.struct([("found", pa.bool_()), ("label", _TEXT)]))
_START = datetime(2025, 3, 3, 1, 2, 3, 456789, UTC)


def _table(rows, **types):
    return pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types.items())
    )


def _with_ids(rows):
    """Prepend a non-contiguous ID to each row, starting from a negative value."""
    return [(1009 * i - 2000, *row) for i, row in enumerate(rows)]


def _with_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 5)
    return rng.sample(rows, len(rows))


def _random_label(rng):
    return (
        rng.choice(EDGE_CASE_LABELS)
        if rng.random() < 0.5
        else f"label{rng.randrange(40)}"
    )


def _random_timestamp(rng):
    return (
        None
        if rng.random() < 0.1
        else _START + timedelta(microseconds=rng.randrange(10**12))
    )


def _sender_records(rng):
    items = [HOT_KEY] * 1100 + EDGE_CASE_ITEMS * 2 + PLAIN_ITEMS[:40] + PLAIN_ITEMS[:20]
    rows = [
        (rng.choice([-1, 2, 10]), item, _random_label(rng))
        for item in rng.sample(items, len(items))
    ]
    rows += [(2, "only too long", "z" * 65), (2, "newest too long", "fits")]
    rows += [(2, "newest too long", "z" * 65)]
    return _table(
        rng.sample(_with_ids(rows), len(rows)),
        seq=_LONG,
        batch_no=_INT,
        item=_TEXT,
        label=_TEXT,
    )


def _sender_changes(rng):
    ops = ["upsert"] * 6 + ["remove"] * 4 + [None, "", "UPSERT", "remove "]
    items = [HOT_KEY] * 20 + EDGE_CASE_ITEMS + PLAIN_ITEMS[20:55] + ["only too long"]
    rows = [
        (
            rng.choice([1, 3, 4]),
            rng.choice(ops),
            rng.choice(items),
            _random_label(rng),
            _random_timestamp(rng),
        )
        for _ in range(160)
    ]
    types = dict(
        change_id=_LONG,
        batch_no=_INT,
        op=_TEXT,
        item=_TEXT,
        label=_TEXT,
        changed_at=_TIME,
    )
    return _table(_with_duplicates(rng, _with_ids(rows)), **types)


def _probes(rng):
    items = (
        [HOT_KEY] * 40
        + EDGE_CASE_ITEMS
        + PLAIN_ITEMS
        + ["only too long", "newest too long", "stranger"]
    )
    rows = [
        (rng.randrange(5), rng.randrange(4), rng.choice(items), _random_timestamp(rng))
        for _ in range(300)
    ]
    rows += [
        (0, 77, None, None),
        (1, 78, "", None),
        (1, 79, "key1", None),
        (3, 80, "key1", None),
    ]
    types = dict(
        probe_id=_LONG, receiver_id=_LONG, request_id=_LONG, item=_TEXT, sent_at=_TIME
    )
    return _table(_with_duplicates(rng, _with_ids(rows)), **types)


def _receivers(_):
    rows = [
        (0, "unlimited", None),
        (1, "barred", 0),
        (2, None, 10),
        (3, "one", 1),
        (9, "idle", 5),
    ]
    return _table(rows, receiver_id=_LONG, receiver_name=_TEXT, max_items=_INT)


def _number_lines(rng, files):
    rows = [
        (*key, 7 * i - 10, line)
        for key, lines in files.items()
        for i, line in enumerate(lines)
    ]
    return rng.sample(rows, len(rows))


def _csv_lines(rng):
    valid_lines = [
        *(
            "007,NULL,1",
            "7,,2",
            ' a , b ,"3"',
            '"x,y","say ""hi""",4',
            '"",empty item,5',
            ",,6",
        ),
        *(
            "tie,b,7",
            "tie,a,7",
            "tie,\u00e9,7",
            "back\\,slash\\,-8",
            "#not a comment,N/A,009",
        ),
        *(
            f"wide,{'w' * 65},10",
            "wide,fits,9",
            "max,,9223372036854775807",
            "007,NULL,1",
        ),
        '"' + 'q""' * 9000 + '",long and quoted,11',
    ]
    malformed_lines = [
        *("", " ", "a,b", "a,b,1,", "a,b,1,d"),
        *("a,b,", "a,b,1.0", "a,b, 1", "a,b,1e3", "a,b,\u0661"),
        *('a,"open,1', 'a,b"c,1', '"a"b,c,1', ' "a",b,1', "a,b,9223372036854775808"),
    ]
    header = "item,label,seq"
    files = {
        (-5,): [header, *valid_lines, header, *malformed_lines],
        (8,): [header],
        (9,): [
            header,
            *(f"{rng.choice(PLAIN_ITEMS)},v{n},{n % 30}" for n in range(90)),
        ],
        (12,): ['"item","label","seq"', "tie,c,7", "key1,newest,99"],
    }
    return _table(_number_lines(rng, files), file_id=_LONG, line_no=_LONG, line=_TEXT)


def _json_lines(rng):
    valid_lines = [
        *("{}", '{"item":"","label":null,"seq":null}', ' {"seq":-3,"item":" a "}\t'),
        '{"Item":"x"}',
        *(
            '{"item":1e5,"label":[1.50, -0]}',
            '{"item":1e999,"label":12345678901234567890.5}',
        ),
        '{"item":123456789012345678901234567890,"label":{"a": [1, "b c"], "d": null},"seq":0}',
        r'{"item":"\u00e9\ud83c\udf43\n\u0000","label":true,"origin":{"item":"nested","seq":"x"}}',
        *(
            '{"item":"a","item":"b","seq":"x","seq":2}',
            '{"seq":9223372036854775807}',
            "{}",
        ),
        '{"item":"a","_end":"a member like any other"}',
    ]
    malformed_lines = [
        *(
            "",
            "  ",
            "42",
            "null",
            '"text"',
            '[{"item":"a"}]',
            '{"item":"cut',
            '{"item":"a"} more',
        ),
        *(
            '{"a":1}{"b":2}',
            '{"a":1},{"b":2}',
            '{"a":1}]',
            "{'item':'a'}",
            '{"item":NaN}',
        ),
        *(
            '{"seq":1.0}',
            '{"seq":1e2}',
            '{"seq":"5"}',
            '{"seq":true}',
            '{"seq":01}',
            '{"seq":""}',
        ),
        *('{"seq":9223372036854775808}', '{"seq":1,"seq":[2]}', '{"item":"a",}'),
    ]
    files = {(1,): valid_lines + malformed_lines, (-2,): valid_lines[:3]}
    return _table(_number_lines(rng, files), file_id=_LONG, line_no=_LONG, line=_TEXT)


def _keyed_lines(rng):
    labeled_lines = [
        "a,1",
        "\t b , two words \r",
        "c,x,y",
        "d",
        ",orphan",
        "",
        '"e,f",g',
        "a,last\0cut",
    ]
    query_lines = [
        "b",
        " a\r",
        "",
        "nobody",
        "d,stray label",
        "a",
        '"e',
        "c",
        "\x0bb\x0c",
        "mid\rdle",
    ]
    files = {
        (1, "db"): labeled_lines,
        (1, "query"): query_lines,
        (2, "db"): ["a,", "b,ignored" + "!" * 2000, "\u00a0c", "mid\rdle", "b"],
        (2, "query"): query_lines,
        (3, "db"): ["", *labeled_lines],
        (3, "query"): query_lines,
        (4, "db"): ["a," + "w" * 1025, "a,overwritten", "b,2"],
        (4, "query"): query_lines,
        (5, "db"): ["a," + "\u00e9" * 512, "," + "w" * 1025],
        (5, "query"): query_lines,
        (6, "db"): labeled_lines,
        (6, "query"): ["a,labeled query", "b"],
        (7, "db"): labeled_lines,
        (7, "query"): [" ,x", "a"],
        (-8, "query"): query_lines,
        (9, "db"): ["item,label", "two returns\r\r"],
        (9, "other side"): ["item"],
        (10, "db"): ["\ufeff,marked", "\ufeffa,1"],
    }
    return _table(
        _number_lines(rng, files), set_id=_LONG, side=_TEXT, line_no=_LONG, line=_TEXT
    )


def npy_bytes(array):
    buffer = io.BytesIO()
    np.save(buffer, array)
    return buffer.getvalue()


def _array_files(_):
    words = np.array([[1, -2], [2**63 - 1, -(2**63)], [1, -2]])
    arrays = [
        *(
            words,
            words,
            np.asfortranarray(words),
            words.astype(">i8"),
            words[0],
            words[:0],
        ),
        *(np.arange(6, dtype="i1").reshape(2, 3), words[:, :0], words.astype("u8")),
        *(
            words.astype("f8"),
            words.reshape(3, 2, 1),
            np.array(5),
            words.astype(object),
        ),
    ]
    contents = [
        *map(npy_bytes, arrays),
        npy_bytes(words)[:-1],
        npy_bytes(words)[:20],
        b"",
        b"junk",
    ]
    rows = _with_ids([("same name.npy", content) for content in contents])
    return _table(rows, file_id=_LONG, file_name=_TEXT, content=_BYTES)


def _binary_records(rng):
    items = [
        None,
        b"",
        b"\0",
        bytes(16),
        bytes(17),
        b"\xff\xfe",
        b"\xff\xff",
        b"ab",
        b"ab\0",
    ]
    labels = [None, b"", b"\0\xff", b"ok\0\xff", b"\xe4\xb8", b"\xed\xa0\x80"]
    labels += [b"\xc0\x80", b"\x10\x01", bytes(range(1, 40)), " \u4e2d ".encode()]
    rows = [
        ("sender", rng.choice(items[:-2] + items[-1:]), label) for label in labels * 3
    ]
    rows += [
        (side, item, None) for item in items * 2 for side in ("receiver", "Sender")
    ]
    return _table(
        _with_ids(rows), record_id=_LONG, side=_TEXT, item=_BYTES, label=_BYTES
    )


def _staged_rows(rng):
    rows = []
    for item in [HOT_KEY] * 20 + EDGE_CASE_ITEMS + PLAIN_ITEMS[:30]:
        label = _random_label(rng)
        for run in ("run_a", "run_b", "run_b", "run c")[
            : rng.choice([1, 2, 2, 2, 2, 3, 4])
        ]:
            wrong_bucket = rng.choice(["01", "1d", "1F", "zz", "a/b", ""])
            stored_bucket = (
                bucket(item) if item and rng.random() < 0.85 else wrong_bucket
            )
            rows.append(
                (
                    run,
                    stored_bucket,
                    item,
                    label if rng.random() < 0.8 else _random_label(rng),
                )
            )
    rows += [("run_b", bucket("new"), "new", None)]
    rows += [
        ("run_a", bucket("nul"), "nul", "cut\0here"),
        ("run_b", bucket("nul"), "nul", "cut\0x"),
    ]
    return _table(
        _with_ids(rows),
        row_id=_LONG,
        folder=_TEXT,
        bucket=_TEXT,
        item=_TEXT,
        label=_TEXT,
    )


def _exchange_messages(rng):
    rows = []
    for exchange_id in range(80):
        op_type = rng.choice(["oprf"] * 8 + ["parms", "query", "OPRF", None])
        directions = [
            "request",
            "response",
            rng.choice(["request", "response", "other"]),
        ]
        base_size = rng.choice([0, 32, 64])
        for direction in directions[
            rng.random() < 0.1 : rng.choice([1, 2, 2, 2, 2, 3])
        ]:
            payload_size = (
                base_size if rng.random() < 0.7 else rng.choice([None, 31, 96])
            )
            payload = None if payload_size is None else rng.randbytes(payload_size)
            version = rng.choice([1] * 6 + [2, None])
            rows.append(
                (
                    exchange_id,
                    exchange_id % 6,
                    direction,
                    op_type,
                    version,
                    payload,
                    _START,
                )
            )
    types = dict(
        message_id=_LONG, exchange_id=_LONG, receiver_id=_LONG, direction=_TEXT
    )
    types |= dict(op_type=_TEXT, protocol_version=_INT, payload=_BYTES, logged_at=_TIME)
    return _table(_with_duplicates(rng, _with_ids(rows)), **types)


def _result_packages(rng):
    entries = [None, (None, "x"), (False, "x"), (False, None)]
    entries += [(True, None), (True, ""), (True, "hit")]
    rows = []
    for query_id in [*range(14), *[3] * 8, *range(10), *range(6)]:
        probe_count = query_id % 5 + (rng.random() < 0.1)
        slot_count = rng.choice([probe_count] * 5 + [probe_count + 1, None])
        slots = None if slot_count is None else rng.choices(entries, k=slot_count)
        rows.append((query_id, 1, probe_count, rng.randrange(4), slots, _START))
    types = dict(package_id=_LONG, query_id=_LONG, receiver_id=_LONG, probe_count=_INT)
    types |= dict(package_count=_INT, slots=_SLOTS, received_at=_TIME)
    return _table(_with_duplicates(rng, _with_ids(rows)), **types)


def _price(rng):
    edge_cases = [None, math.nan, math.inf, -math.inf, 0.0, -7.5, *[100.0] * 8]
    return rng.choice(edge_cases) if rng.random() < 0.5 else rng.uniform(0, 1000)


def _customer(rng):
    segments = ["BUILDING"] * 5 + ["building", None]
    rows = [
        (key - 1, name, rng.choice(segments))
        for key, name in enumerate(EDGE_CASE_LABELS * 2)
    ]
    return _table(rows, c_custkey=_LONG, c_name=_TEXT, c_mktsegment=_TEXT)


def _orders(rng):
    rows = [
        (
            rng.choice([None, *range(-1, 45)]),
            rng.choice(["F", "F", "O", None]),
            _price(rng),
            rng.choice(["1-URGENT", "1-URGENT", "5-LOW", None]),
        )
        for _ in range(300)
    ]
    types = dict(o_orderkey=_LONG, o_custkey=_LONG, o_orderstatus=_TEXT)
    return _table(_with_ids(rows), **types, o_totalprice=_DOUBLE, o_orderpriority=_TEXT)


def _part(rng):
    prices = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        0.1 + 0.2,
        5e-324,
        -1.7976931348623157e308,
    ]
    rows = [
        (key, rng.choice([None, 0, -(2**31), 7]), price)
        for key, price in enumerate(prices * 2)
    ]
    return _table(
        [*rows, (-1, None, None)], p_partkey=_LONG, p_size=_INT, p_retailprice=_DOUBLE
    )


def _lineitem(rng):
    rows = [(1, rng.choice([None, *range(-1, 20)]), _price(rng)) for _ in range(200)]
    types = dict(l_orderkey=_LONG, l_partkey=_LONG, l_extendedprice=_DOUBLE)
    return _table(_with_duplicates(rng, rows), **types)


def _embeddings(_):
    vectors = [
        None,
        [],
        [1.0, None],
        [0.1, 2.0],
        [0.1, 2.0],
        [math.nan, -math.inf, 0.0],
        [3.5],
    ]
    return _table(
        _with_ids([(v,) for v in vectors]),
        vec_id=_LONG,
        embedding=pa.list_(pa.float32()),
    )


_BUILDERS = (
    *(
        _sender_records,
        _sender_changes,
        _probes,
        _receivers,
        _csv_lines,
        _json_lines,
        _keyed_lines,
    ),
    *(
        _array_files,
        _binary_records,
        _staged_rows,
        _exchange_messages,
        _result_packages,
    ),
    *(_customer, _orders, _part, _lineitem, _embeddings),
)


def write(folder, *, seed=0, empty=False):
    """Write all tables to a directory as Parquet, optionally with no rows, and return its path."""
    for builder in _BUILDERS:
        table = builder(random.Random(seed))
        name = builder.__name__.removeprefix("_")
        pq.write_table(
            table.slice(0, 0) if empty else table, f"{folder}/{name}.parquet"
        )
    return str(folder)
