"""The RFC 9497 oblivious pseudorandom function (OPRF, P256-SHA256) as Spark column expressions.

Items are passed as fingerprints, so only 32 bytes per row are sent to Python. The 32-byte output
is the item's token followed by its label key. The sender computes it directly with
`keyed_output`; a receiver gets the same bytes from `blind`, the sender's `evaluate`, and
`unblind`, without revealing the item or learning the secret.

To process multiple parties in one job, pass a ``party`` column. Each row then uses
``secret.derive(party)``, exactly as if that party had run the job alone.
"""

from __future__ import annotations

import hmac
from collections.abc import Callable, Sequence
from hashlib import sha256
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from veiljoin.functions.curve import ORDER, Curve, hash_to_field, invert_all
from veiljoin.functions.digests import as_column
from veiljoin.secret import Secret

TOKEN_BYTES = 16
LABEL_KEY_BYTES = 16

# Domain separation tags that RFC 9497 prescribes for this suite.
_CONTEXT = b"OPRFV1-\x00-P256-SHA256"
GROUP_DOMAIN = b"HashToGroup-" + _CONTEXT
_KEY_DOMAIN = b"DeriveKeyPair" + _CONTEXT

Party = Column | str | None
_T = TypeVar("_T")


def derive_key(secret: Secret, info: bytes = b"veiljoin index") -> int:
    """Derive the sender's non-zero private scalar using the RFC's DeriveKeyPair."""
    key_material = secret.seed + len(info).to_bytes(2) + info
    candidates = (
        hash_to_field(key_material + bytes([n]), _KEY_DOMAIN, 1, ORDER)[0]
        for n in range(256)
    )
    return next(scalar for scalar in candidates if scalar)


def finalize(message: bytes, point: bytes) -> bytes:
    """Compute the OPRF output from the input message and the unblinded point."""
    hash_input = len(message).to_bytes(2) + message + len(point).to_bytes(2) + point
    return sha256(hash_input + b"Finalize").digest()


def _values(array: pa.Array) -> list:
    return array.to_numpy(zero_copy_only=False).tolist()


def _derive_per_party(
    secret: Secret, parties: Sequence[str | None], derive_fn: Callable[[Secret], _T]
) -> list[_T]:
    by_party = {
        party: derive_fn(secret if party is None else secret.derive(party))
        for party in set(parties)
    }
    return [by_party[party] for party in parties]


def _derive_blinds(
    secret: Secret, messages: Sequence[bytes], parties: pa.Array
) -> list[int]:
    """Derive blinds deterministically, so task retries reproduce them without storing any."""
    seeds = _derive_per_party(
        secret, _values(parties), lambda party_secret: party_secret.seed
    )
    return [
        int.from_bytes(hmac.digest(seed, b"blind:" + message, "sha512")) % (ORDER - 1)
        + 1
        for seed, message in zip(seeds, messages, strict=True)
    ]


def _apply_udf(function: Callable, *inputs: Column | str, party: Party) -> Column:
    # Mark as nondeterministic so Catalyst does not copy this expensive UDF into pushed-down filters.
    udf = F.arrow_udf(function, BinaryType()).asNondeterministic()
    return udf(
        *inputs, (F.lit(None) if party is None else as_column(party)).cast("string")
    )


def keyed_output(
    fingerprint: Column | str, secret: Secret, party: Party = None
) -> Column:
    """Sender: compute each item's token and label key. Duplicates in a batch are computed once."""

    def compute_keyed_output(fingerprints: pa.Array, parties: pa.Array) -> pa.Array:
        rows = list(zip(_values(fingerprints), _values(parties), strict=True))
        distinct_rows = [row for row in dict.fromkeys(rows) if row[0] is not None]
        messages = [message for message, _ in distinct_rows]
        keys = _derive_per_party(
            secret, [party_id for _, party_id in distinct_rows], derive_key
        )
        with Curve() as curve:
            points = curve.hash_and_multiply(messages, GROUP_DOMAIN, keys)
        outputs = dict(zip(distinct_rows, map(finalize, messages, points), strict=True))
        return pa.array([outputs.get(row) for row in rows], pa.binary())

    return _apply_udf(compute_keyed_output, fingerprint, party=party)


def blind(fingerprint: Column | str, secret: Secret, party: Party = None) -> Column:
    """Receiver: compute a blinded point that looks random to anyone without the session secret."""

    def compute_blinded(fingerprints: pa.Array, parties: pa.Array) -> pa.Array:
        messages = _values(fingerprints)
        blinds = _derive_blinds(secret, messages, parties)
        with Curve() as curve:
            return pa.array(
                curve.hash_and_multiply(messages, GROUP_DOMAIN, blinds), pa.binary()
            )

    return _apply_udf(compute_blinded, fingerprint, party=party)


def evaluate(point: Column | str, secret: Secret, party: Party = None) -> Column:
    """Sender: multiply a blinded point by the secret key. Return null for an invalid point."""

    def compute_evaluated(points: pa.Array, parties: pa.Array) -> pa.Array:
        keys = _derive_per_party(secret, _values(parties), derive_key)
        with Curve() as curve:
            return pa.array(curve.multiply(_values(points), keys), pa.binary())

    return _apply_udf(compute_evaluated, point, party=party)


def unblind(
    fingerprint: Column | str, point: Column | str, secret: Secret, party: Party = None
) -> Column:
    """Receiver: recover the token and label key from an evaluated point, or null if invalid."""

    def compute_unblinded(
        fingerprints: pa.Array, points: pa.Array, parties: pa.Array
    ) -> pa.Array:
        messages = _values(fingerprints)
        inverses = invert_all(_derive_blinds(secret, messages, parties), ORDER)
        with Curve() as curve:
            unblinded = curve.multiply(_values(points), inverses)
        outputs = [
            p and finalize(message, p)
            for message, p in zip(messages, unblinded, strict=True)
        ]
        return pa.array(outputs, pa.binary())

    return _apply_udf(compute_unblinded, fingerprint, point, party=party)


def extract_token(output: Column | str) -> Column:
    return F.substring(output, 1, TOKEN_BYTES)


def extract_label_key(output: Column | str) -> Column:
    return F.substring(output, TOKEN_BYTES + 1, LABEL_KEY_BYTES)
