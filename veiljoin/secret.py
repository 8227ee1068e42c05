"""Generation, storage and derivation of a party's secret key material."""

from __future__ import annotations

import hmac
import os
import secrets
from dataclasses import dataclass, field

SECRET_BYTES = 32


@dataclass(frozen=True)
class Secret:
    """A 32-byte random seed from which a party's keys and blinding factors are derived.

    A secret is passed to tasks only through function closures. It is never used as a column or
    literal, so it does not appear in tables, query plans or event logs.
    """

    seed: bytes = field(repr=False)

    def __post_init__(self) -> None:
        if len(self.seed) != SECRET_BYTES:
            raise ValueError(f"a secret has exactly {SECRET_BYTES} bytes")

    @classmethod
    def generate(cls) -> Secret:
        return cls(secrets.token_bytes(SECRET_BYTES))

    @classmethod
    def load(cls, path: str) -> Secret:
        """Read a secret from a local file written by `save`."""
        with open(path, encoding="ascii") as file:
            return cls(bytes.fromhex(file.read()))

    def save(self, path: str) -> None:
        """Write the secret to a new local file that only its owner can read."""
        descriptor = os.open(path, os.O_WRONLY | os.O_CREAT | os.O_EXCL, 0o600)
        with open(descriptor, "w", encoding="ascii") as file:
            file.write(self.seed.hex() + "\n")

    def derive(self, party: object) -> Secret:
        """Derive an independent secret for ``party``, for jobs that serve multiple parties."""
        return Secret(hmac.digest(self.seed, f"party:{party}".encode(), "sha256"))

    @property
    def key_id(self) -> str:
        """Public fingerprint of the secret, stored with an index to detect a key mismatch."""
        return hmac.digest(self.seed, b"key id", "sha256")[:16].hex()
