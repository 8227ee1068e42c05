"""Tests for the elliptic-curve oblivious pseudorandom function (OPRF) and secret handling."""

import os
import stat

import pytest
from hypothesis import settings

from tests.support import create_items_df
from veiljoin import Secret
from veiljoin.functions import oprf
from veiljoin.functions.digests import fingerprint

# Test vectors from RFC 9497, appendix A.3.1: input, blinded point, evaluated point and output.
RFC_SEED, RFC_KEY_INFO = b"\xa3" * 32, b"test key"
RFC_KEY = 0x159749D750713AFE245D2D39CCFAAE8381C53CE92D098A9375EE70739C7AC0BF
RFC_BLIND = 0x3338FA65EC36E0290022B48EB562889D89DBFA691D1CDE91517FA222ED7AD364
RFC_VECTORS = [
    (
        "00",
        "03723a1e5c09b8b9c18d1dcbca29e8007e95f14f4732d9346d490ffc195110368d",
        "030de02ffec47a1fd53efcdd1c6faf5bdc270912b8749e783c7ca75bb412958832",
        "a0b34de5fa4c5b6da07e72af73cc507cceeb48981b97b7285fc375345fe495dd",
    ),
    (
        "5a" * 17,
        "03cc1df781f1c2240a64d1c297b3f3d16262ef5d4cf102734882675c26231b0838",
        "03a0395fe3828f2476ffcd1f4fe540e5a8489322d398be3c4e5a869db7fcb7c52c",
        "c748ca6dd327f0ce85f4ae3a8cd6d4d5390bbb804c9e12dcf94f853fece3dcce",
    ),
]


def test_blinded_evaluation_matches_direct_evaluation(spark, secret):
    session_secret = Secret.generate()
    items_df = create_items_df(spark, ["a", "a", "A", "x" * 100_000]).withColumn(
        "fp", fingerprint("item")
    )
    rows = (
        items_df.withColumn("blinded", oprf.blind("fp", session_secret))
        .withColumn("answer", oprf.evaluate("blinded", secret))
        .withColumn("exchanged", oprf.unblind("fp", "answer", session_secret))
        .withColumn("direct", oprf.keyed_output("fp", secret))
        .collect()
    )
    assert all(row.exchanged == row.direct and len(row.direct) == 32 for row in rows)
    assert len({row.direct for row in rows}) == 3


def test_keyed_output_uses_derived_secret_per_party(spark, secret):
    fingerprint_col = fingerprint("item")
    party_output, derived_output, master_output = (
        create_items_df(spark, ["p"])
        .select(
            oprf.keyed_output(fingerprint_col, secret, party="item"),
            oprf.keyed_output(fingerprint_col, secret.derive("p")),
            oprf.keyed_output(fingerprint_col, secret),
        )
        .first()
    )
    assert party_output == derived_output != master_output


def test_secret_is_saved_with_owner_only_permissions_and_redacted_in_repr(
    secret, tmp_path
):
    path = tmp_path / "secret"
    secret.save(path)
    assert Secret.load(path) == secret
    assert stat.S_IMODE(os.stat(path).st_mode) == 0o600
    assert repr(secret) == "Secret()"
    with pytest.raises(FileExistsError):
        Secret.generate().save(path)
    with pytest.raises(ValueError):
        Secret(b"short")
