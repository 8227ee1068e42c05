"""Brute-force Python reference implementations for the jobs that have no reference SQL.

`EXPECTED_ROWS` computes a job's exact rows. `PROPERTIES` checks invariants for jobs whose output
is not fixed, such as tokens, approximate quantiles or a membership filter's false positives.
"""

import math
import re
import struct
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from hashlib import blake2b
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.support import assert_same_rows, to_tuples

EXPECTED_ROWS = {}
PROPERTIES = {}


def exact(function):
    EXPECTED_ROWS[function.__name__] = function
    return function


def by_properties(function):
    PROPERTIES[function.__name__] = function
    return function


def verify(name, result, data_dir):
    if name in EXPECTED_ROWS:
        assert_same_rows(to_tuples(result), EXPECTED_ROWS[name](data_dir))
    else:
        PROPERTIES[name](
            [SimpleNamespace(**row) for row in result.to_pylist()], data_dir
        )


def table(data_dir, name):
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def digest(item):
    return blake2b(item.encode(), digest_size=16).hexdigest()


def bucket(item):
    return digest(item)[:2]


def size(label):
    return len((label or "").encode())


def truncate_at_nul(label):
    return (label or "").partition("\0")[0]


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def items(rows):
    return {row.item for row in rows if row.item}


def load_hashed_records(data_dir):
    """Load and hash the sender records with a non-empty item, sorted by digest and then seq."""
    rows = [row for row in table(data_dir, "sender_records") if row.item]
    for row in rows:
        row.digest, row.bucket = digest(row.item), bucket(row.item)
    return sorted(rows, key=lambda row: (row.digest, row.seq))


def entries(rows, sort_key=lambda row: row.seq):
    """Return the expected label for each item in an index with a 64-byte label width."""
    valid = [row for row in rows if row.item and size(row.label) <= 64]
    return {row.item: truncate_at_nul(row.label) for row in sorted(valid, key=sort_key)}


def shard_sizes(labels):
    """Return the key count and total label bytes for each bucket."""
    shards = group_by(labels, bucket).items()
    return {
        name: (len(keys), sum(size(labels[key]) for key in keys))
        for name, keys in shards
    }


def chunks(rows, chunk_size):
    return [
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    ]


def falling(rows):
    return sorted(rows, key=lambda row: (-int(row.digest, 16), row.seq))


@exact
def hash_keys(data_dir):
    return [(row.seq, row.digest) for row in load_hashed_records(data_dir)]


@exact
def assign_buckets(data_dir):
    return [
        (row.seq, row.bucket, int(row.bucket, 16))
        for row in load_hashed_records(data_dir)
    ]


@exact
def sink_buckets(data_dir):
    return [
        (r.seq, r.item, r.label, r.digest, r.bucket, int(r.bucket, 16))
        for r in load_hashed_records(data_dir)
    ]


@exact
def filter_bucket(data_dir):
    selected = [
        row
        for row in load_hashed_records(data_dir)
        if row.digest.startswith(("06", "f", "0a"))
    ]
    return [(row.seq, row.item, row.label) for row in selected]


@exact
def bucket_counts(data_dir):
    rows = load_hashed_records(data_dir)
    groups = group_by(rows, lambda row: int(row.digest[:4], 16))
    yield "total", None, len(rows), len(items(rows))
    for bucket_no in range(16**4):
        yield f"{bucket_no:04x}", bucket_no, len(groups[bucket_no]), len(
            items(groups[bucket_no])
        )


@exact
def stage_buckets(data_dir):
    for name, rows in group_by(
        load_hashed_records(data_dir), lambda row: row.bucket
    ).items():
        for batch_no, added in Counter(row.batch_no for row in rows).items():
            yield name, batch_no, added, sum(row.batch_no <= batch_no for row in rows)


@exact
def bucket_tree(data_dir):
    for name, rows in group_by(
        load_hashed_records(data_dir), lambda row: row.bucket
    ).items():
        children = group_by(rows, lambda row: row.digest[2:4])
        yield name, 1, len(rows), len(items(rows)), len(children)
        for child, child_rows in children.items():
            yield f"{name}/{child}", 2, len(child_rows), len(items(child_rows)), 0


def split_until_fit(digests, capacity, depth=1):
    for prefix, group in group_by(digests, lambda value: value[:depth]).items():
        if len(group) > capacity and len(set(group)) > 1:
            yield from split_until_fit(group, capacity, depth + 1)
        else:
            yield prefix, len(group), len(set(group)), len(group) > capacity


@exact
def bucket_adaptive(data_dir):
    return split_until_fit([row.digest for row in load_hashed_records(data_dir)], 256)


@exact
def bucket_equal_depth(data_dir):
    rows = load_hashed_records(data_dir)
    bounds = [
        rows[math.ceil(n * len(rows) / 10) - 1].digest for n in range(1, 11) if rows
    ]
    bins = group_by(rows, lambda row: bisect_left(bounds, row.digest))
    return [
        (n + 1, bound, len(bins[n]), len(items(bins[n])))
        for n, bound in enumerate(bounds)
    ]


@exact
def sort_by_hash(data_dir):
    rows = load_hashed_records(data_dir)
    desc_ranks = {row.seq: rank for rank, row in enumerate(falling(rows), 1)}
    return [
        (row.seq, row.digest, rank, desc_ranks[row.seq])
        for rank, row in enumerate(rows, 1)
    ]


@exact
def first_by_hash(data_dir):
    rows = load_hashed_records(data_dir)
    for direction, sorted_rows in (("asc", rows), ("desc", falling(rows))):
        for rank, row in enumerate(sorted_rows[:100], 1):
            yield direction, rank, row.seq, row.item, row.label, row.digest


@exact
def batch_rows(data_dir):
    for batch_no, rows in enumerate(chunks(load_hashed_records(data_dir), 1000)):
        bounds = rows[0].seq, rows[0].digest, rows[-1].seq, rows[-1].digest
        yield batch_no, len(rows), *bounds, len({row.bucket for row in rows})


@exact
def group_by_bucket(data_dir):
    for name, rows in group_by(
        load_hashed_records(data_dir), lambda row: row.bucket
    ).items():
        for block_no, block in enumerate(chunks(rows, 256)):
            yield name, block_no, *zip(
                *((row.seq, row.item, row.label) for row in block)
            )


@exact
def pack_pages(data_dir):
    for name, keys in group_by(items(load_hashed_records(data_dir)), bucket).items():
        for position, item in enumerate(sorted(keys, key=digest)):
            yield item, name, *divmod(position, 20)


@exact
def packing_report(data_dir):
    key_counts = Counter(map(bucket, items(load_hashed_records(data_dir)))).values()
    for capacity in (20, 256, 8100):
        page_counts = [math.ceil(count / capacity) for count in key_counts]
        fill_rate = (
            sum(key_counts) / (sum(page_counts) * capacity) if page_counts else 0.0
        )
        yield capacity, sum(key_counts), sum(page_counts), max(
            page_counts, default=0
        ), fill_rate


@exact
def map_rows(data_dir):
    return [
        (row.seq, *struct.unpack("<qq", bytes.fromhex(row.digest)))
        for row in load_hashed_records(data_dir)
    ]


@exact
def map_buckets(data_dir):
    for name, rows in group_by(
        load_hashed_records(data_dir), lambda row: row.bucket
    ).items():
        item_groups = group_by(rows, lambda row: row.item).values()
        conflicts = sum(
            len({row.label or "" for row in group}) > 1 for group in item_groups
        )
        yield name, len(rows), len(item_groups), conflicts, max(
            size(row.label) for row in rows
        )


def compute_collision_stats(sender_items, probe_items, bits):
    prefix_counts = Counter(digest(item)[: bits // 4] for item in sender_items)
    colliding = sum(count for count in prefix_counts.values() if count > 1)
    false_matches = sum(
        digest(item)[: bits // 4] in prefix_counts
        for item in probe_items - sender_items
    )
    log2_risk = math.log2(len(sender_items) or 1) - bits
    log2_run_risk = min(0.0, log2_risk + math.log2(len(probe_items) or 1))
    return (
        bits,
        colliding,
        false_matches,
        min(0.0, log2_risk),
        log2_run_risk,
        log2_run_risk < -40,
    )


@exact
def collision_report(data_dir):
    sender_items = items(load_hashed_records(data_dir))
    probe_items = items(table(data_dir, "probes"))
    return [
        compute_collision_stats(sender_items, probe_items, bits)
        for bits in (16, 24, 32, 80, 96, 112, 128)
    ]


@exact
def routed_lookup(data_dir):
    labels = entries(load_hashed_records(data_dir))
    probe_items = items(table(data_dir, "probes"))
    return [
        (item, bucket(item), item in labels, labels.get(item)) for item in probe_items
    ]


@exact
def build_sharded_index(data_dir):
    return [
        (name, *sizes)
        for name, sizes in shard_sizes(entries(load_hashed_records(data_dir))).items()
    ]


@exact
def build_shards_in_batches(data_dir):
    labels = entries(load_hashed_records(data_dir), lambda row: (row.batch_no, row.seq))
    return [(item, bucket(item), label) for item, label in labels.items()]


@exact
def verify_roundtrip(data_dir):
    labels = entries(load_hashed_records(data_dir))
    for name, rows in group_by(
        load_hashed_records(data_dir), lambda row: row.bucket
    ).items():
        matched = sum(labels.get(row.item) == (row.label or "") for row in rows)
        missing = sum(row.item not in labels for row in rows)
        yield name, len(rows), matched, len(rows) - matched - missing, missing


def _is_hex(value, length):
    return re.fullmatch(f"[0-9a-f]{{{length}}}", value)


@by_properties
def tokenize_keys(result, data_dir):
    item_by_seq = {row.seq: row.item for row in load_hashed_records(data_dir)}
    assert sorted(row.seq for row in result) == sorted(item_by_seq)
    item_tokens = {(item_by_seq[row.seq], row.token, row.other_token) for row in result}
    tokens = {token for _, *token_pair in item_tokens for token in token_pair}
    assert len(item_tokens) == len(set(item_by_seq.values())) == len(tokens) / 2
    assert all(_is_hex(token, 32) for token in tokens)


@by_properties
def blind_probes(result, data_dir):
    expected = [
        (session, item)
        for session in (1, 2)
        for item in items(table(data_dir, "probes"))
    ]
    assert_same_rows([(row.session, row.item) for row in result], expected)
    assert (
        len({row.point for row in result})
        == len({row.handle for row in result})
        == len(result)
    )
    assert all(_is_hex(row.point, 66) and _is_hex(row.handle, 32) for row in result)


@by_properties
def unblind_responses(result, data_dir):
    assert sorted(row.item for row in result) == sorted(
        items(table(data_dir, "probes"))
    )
    assert all(row.token == row.direct_token and row.label_keys_agree for row in result)
    assert len({row.token for row in result if _is_hex(row.token, 32)}) == len(result)


def _assert_filter_answers(results, members):
    assert all(is_hit is True for item, is_hit in results.items() if item in members)
    non_member_results = [
        is_hit for item, is_hit in results.items() if item not in members
    ]
    assert None not in non_member_results and sum(
        non_member_results
    ) <= 5 + 0.005 * len(non_member_results)


def _get_items_for_op(data_dir, op):
    return items(row for row in table(data_dir, "sender_changes") if row.op == op)


@by_properties
def membership_filter_build(result, data_dir):
    members = items(load_hashed_records(data_dir)) | _get_items_for_op(
        data_dir, "upsert"
    )
    all_items = members | items(table(data_dir, "sender_changes"))
    assert_same_rows(
        [(r.item, r.member) for r in result], [(i, i in members) for i in all_items]
    )
    _assert_filter_answers({row.item: row.maybe for row in result}, members)


@by_properties
def membership_filter_probe(result, data_dir):
    members = items(load_hashed_records(data_dir))
    probe_items = items(table(data_dir, "probes"))
    assert_same_rows(
        [(r.item, r.found) for r in result], [(i, i in members) for i in probe_items]
    )
    _assert_filter_answers({row.item: row.candidate for row in result}, members)


@by_properties
def membership_filter_remove(result, data_dir):
    members = items(load_hashed_records(data_dir))
    removed = _get_items_for_op(data_dir, "remove")
    assert_same_rows(
        [(r.item, r.removed) for r in result], [(i, i in removed) for i in members]
    )
    _assert_filter_answers({row.item: row.maybe for row in result}, members - removed)


@by_properties
def rebalance(result, data_dir):
    source = table(data_dir, "sender_records")
    assert_same_rows(
        *([(r.seq, r.item, r.label) for r in rows] for rows in (result, source))
    )
    block_sizes = Counter(row.block for row in result)
    assert set(block_sizes) <= set(range(200))
    assert all(
        abs(block_sizes[n] - len(source) / 200) <= len(source) / 2000 + 32
        for n in range(200)
    )


def _is_finite(value):
    return value is not None and math.isfinite(value)


@by_properties
def bucket_equal_depth_approx(result, data_dir):
    values = sorted(
        filter(_is_finite, (row.l_extendedprice for row in table(data_dir, "lineitem")))
    )
    bins = sorted(result, key=lambda row: row.bin)
    cumulative_count = 0
    assert [row.bin for row in bins] == (list(range(1, 11)) if values else [])
    for row in bins:
        count_lt = bisect_left(values, row.upper_bound)
        count_le = bisect_right(values, row.upper_bound)
        assert count_lt < count_le
        assert count_lt <= (row.bin / 10 + 0.001) * len(values) + 1
        assert count_le >= (row.bin / 10 - 0.001) * len(values) - 1
        assert row.row_count == count_le - cumulative_count
        cumulative_count = count_le
    assert cumulative_count == len(values)


@by_properties
def bucket_supervised(result, data_dir):
    orders = table(data_dir, "orders")
    orders = [
        row
        for row in orders
        if _is_finite(row.o_totalprice) and row.o_orderstatus is not None
    ]
    bins = sorted(result, key=lambda row: row.bin)
    bounds = [row.upper_bound for row in bins]
    assert len(bins) <= 10 and bounds == sorted(set(bounds))
    assert sum(row.row_count for row in bins) == len(orders)
    for bin_idx, rows in group_by(
        orders, lambda row: bisect_left(bounds, row.o_totalprice)
    ).items():
        finished = sum(row.o_orderstatus == "F" for row in rows)
        assert (bins[bin_idx].row_count, bins[bin_idx].finished_count) == (
            len(rows),
            finished,
        )


@by_properties
def reshard_index(result, data_dir):
    labels = entries(table(data_dir, "sender_records"))
    assert_same_rows([(row.item, row.label) for row in result], labels.items())
    assert len({row.token for row in result}) == len(result)
    for row in result:
        assert re.fullmatch("[0-9a-f]{32}", row.token)
        assert (row.old_shard, row.new_shard) == (row.token[:1], row.token[:2])


@by_properties
def lookup_partial_export(result, data_dir):
    labels = entries(table(data_dir, "sender_records"))
    probes = {
        (r.receiver_id, r.request_id, r.item)
        for r in table(data_dir, "probes")
        if r.item
    }
    assert_same_rows(
        [
            (r.receiver_id, r.request_id, r.item, r.found, r.label, r.key_count)
            for r in result
        ],
        [
            (*probe, probe[2] in labels, labels.get(probe[2]), len(labels))
            for probe in probes
        ],
    )
    sizes = {row.shard: row.shard_entries for row in result}
    assert len({(row.item, row.shard) for row in result}) == len(items(result))
    assert sum(sizes.values()) <= len(labels)
    for shard, rows in group_by(result, lambda row: row.shard).items():
        assert re.fullmatch("[0-9a-f]{2}", shard)
        assert {row.shard_entries for row in rows} == {sizes[shard]}
        assert len(items(rows) & set(labels)) <= sizes[shard] <= len(labels) / 128 + 32
    for rows in group_by(
        result, lambda row: (row.receiver_id, row.request_id)
    ).values():
        fetched = sum(sizes[shard] for shard in {row.shard for row in rows})
        assert all(
            math.isclose(row.fetched_share, fetched / max(len(labels), 1))
            for row in rows
        )


@by_properties
def generate_sets(result, data_dir):
    rows_by_side = group_by(result, lambda row: row.side)
    sizes = {"sender": "sender_records", "receiver": "probes"}
    sizes = {side: len(table(data_dir, name)) for side, name in sizes.items()}
    for side, count in sizes.items():
        assert sorted(row.row_no for row in rows_by_side[side]) == list(range(count))
        assert len(items(rows_by_side[side])) == count
    assert (
        len(items(rows_by_side["sender"]) & items(rows_by_side["receiver"]))
        == min(sizes.values()) // 2
    )
    texts = [row.item for row in result] + [row.label for row in rows_by_side["sender"]]
    assert all(re.fullmatch("[A-Za-z]{64}", text) for text in texts)
    assert all(row.label is None for row in rows_by_side["receiver"])
