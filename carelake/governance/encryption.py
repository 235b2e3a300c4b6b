"""Field-level encryption of protected health information (PHI)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from carelake.functions.privacy import one_way_token
from carelake.governance.keys import ENCRYPTION_SETTING, Cipher, find_key
from carelake.sources.tables import read_table, store
from carelake.sources.workspace import output_folder

ENCRYPTED_FIELDS = ("last_name", "dob")


def encrypt_fields(
    df: DataFrame, fields: Sequence[str], cipher: Cipher | None
) -> DataFrame:
    """Replace each field with ``<field>_encrypted``, falling back to a one-way hash token without a cipher."""
    protect_fn = cipher.encrypt if cipher else one_way_token
    return df.withColumns(
        {f"{name}_encrypted": protect_fn(name) for name in fields}
    ).drop(*fields)


def decrypt_fields(
    df: DataFrame, fields: Sequence[str], cipher: Cipher, role: str
) -> DataFrame:
    """Add ``<field>_decrypted`` for each encrypted field. Restricted to clinical and billing roles."""
    return df.withColumns(
        {
            f"{name}_decrypted": cipher.decrypt(f"{name}_encrypted", role)
            for name in fields
        }
    )


def phi_encryption(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    key: str | None = None,
    role: str = "physician",
) -> DataFrame:
    """Store last names and birth dates as ``patients_encrypted``, and return what a role gets back from that.

    ``last_name_digest`` is the token under which the same name is found in tables protected without a key.
    If neither the call nor the session has a key, such tokens are what is stored, and nothing can be decrypted.
    """
    cipher = Cipher(spark, key) if find_key(spark, key, ENCRYPTION_SETTING) else None
    patients_df = read_table(spark, data_dir, "patients").select(
        "patient_id", *ENCRYPTED_FIELDS
    )
    encrypted_df = encrypt_fields(patients_df, ENCRYPTED_FIELDS, cipher)
    stored_df = store(
        encrypted_df, f"{output_folder(spark, output_dir)}/patients_encrypted"
    )
    if cipher is None:
        null_cols = {
            f"{name}_decrypted": lit(None).cast("string") for name in ENCRYPTED_FIELDS
        }
        return stored_df.withColumns(
            null_cols | {"last_name_digest": col("last_name_encrypted")}
        )
    decrypted_df = decrypt_fields(stored_df, ENCRYPTED_FIELDS, cipher, role)
    return decrypted_df.withColumn(
        "last_name_digest", one_way_token("last_name_decrypted")
    )
