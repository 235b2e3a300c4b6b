"""Key handling that keeps secrets out of Spark output, query plans and event logs."""

import hashlib

from pyspark.sql import Column, SparkSession

from carelake.functions import privacy
from carelake.functions.numeric import ColumnOrName
from carelake.governance.policy import find_role
from carelake.sources.workspace import create_small_dataframe

# Session configs that hold the keys. Spark redacts any config with "secret" in its name.
PSEUDONYM_SETTING = "spark.carelake.pseudonym.secret"
ENCRYPTION_SETTING = "spark.carelake.encryption.secret"


class MissingKeyError(PermissionError):
    """Raised when a required key is missing. There is no default, since a known key would offer no protection."""


def find_key(spark: SparkSession, key: str | None, config_name: str) -> str | None:
    return key or spark.conf.get(config_name, None)


def _require_key_bytes(spark: SparkSession, key: str | None, config_name: str) -> bytes:
    if not (key := find_key(spark, key, config_name)):
        raise MissingKeyError(f"Give a key, or set {config_name}")
    return key.encode()


def _secret_as_subquery(spark: SparkSession, secret: bytes) -> Column:
    # Use a scalar subquery because literals appear in the query plan, while table rows do not.
    return create_small_dataframe(spark, [(secret,)], "secret binary").scalar()


class Pseudonymizer:
    """Pseudonymizes identifiers with the given key, falling back to the session config."""

    def __init__(self, spark: SparkSession, key: str | None = None):
        self._pads = [
            _secret_as_subquery(spark, pad)
            for pad in privacy.hmac_pads(
                _require_key_bytes(spark, key, PSEUDONYM_SETTING)
            )
        ]

    def __call__(self, text: ColumnOrName) -> Column:
        return privacy.pseudonym(text, *self._pads)


class Cipher:
    """Encrypts fields with a 256-bit key derived from the given secret, falling back to the session config."""

    def __init__(self, spark: SparkSession, key: str | None = None):
        self._key = _secret_as_subquery(
            spark,
            hashlib.sha256(_require_key_bytes(spark, key, ENCRYPTION_SETTING)).digest(),
        )

    def encrypt(self, text: ColumnOrName) -> Column:
        return privacy.encrypt_text(text, self._key)

    def decrypt(self, ciphertext: ColumnOrName, role: str) -> Column:
        """Decrypt a column. Raises ``PermissionError`` if the role is not authorized to view identifiers."""
        if not find_role(role).sees_identifiers:
            raise PermissionError(f"The role {role} may not decrypt identifying fields")
        return privacy.decrypt_text(ciphertext, self._key)
