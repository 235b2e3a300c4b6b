"""Masking, hashing, keyed pseudonyms and encryption of identifying text, all as built-in expressions."""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aes_decrypt,
    aes_encrypt,
    concat,
    lit,
    sha2,
    substring,
    to_binary,
    unhex,
    when,
)

from carelake.functions.numeric import ColumnOrName, column

ERASED = "ERASED"

SHORT_DIGEST_LENGTH = 16

_SHA256_BLOCK_BYTES = 64


def mask_text(text: ColumnOrName) -> Column:
    """The first character followed by three stars."""
    return concat(substring(text, 1, 1), lit("***"))


def digest(text: ColumnOrName) -> Column:
    """The SHA-256 of UTF-8 text in hex, the form in which phone numbers and e-mail addresses are kept."""
    return sha2(text, 256)


def short_digest(text: ColumnOrName) -> Column:
    return substring(digest(text), 1, SHORT_DIGEST_LENGTH)


def hmac_pads(key: bytes) -> tuple[bytes, bytes]:
    """The inner and outer key blocks of HMAC-SHA256, as RFC 2104 defines them."""
    block = (
        hashlib.sha256(key).digest() if len(key) > _SHA256_BLOCK_BYTES else key
    ).ljust(_SHA256_BLOCK_BYTES, b"\0")
    return bytes(byte ^ 0x36 for byte in block), bytes(byte ^ 0x5C for byte in block)


def pseudonym(text: ColumnOrName, inner_pad: Column, outer_pad: Column) -> Column:
    """The start of the text's HMAC-SHA256; null and empty text stay.

    Equal texts get equal pseudonyms, so tables can still be joined. Not even the key turns one back.
    """
    text = column(text)
    inner = unhex(digest(concat(inner_pad, text.cast("binary"))))
    return when(text == "", text).otherwise(short_digest(concat(outer_pad, inner)))


def encrypt_text(text: ColumnOrName, key: Column) -> Column:
    """AES-GCM ciphertext in hex. Every value gets a fresh nonce, so equal texts look different."""
    return F.hex(aes_encrypt(column(text).cast("binary"), key, lit("GCM")))


def decrypt_text(ciphertext: ColumnOrName, key: Column) -> Column:
    """The text behind ``encrypted``. A wrong key or an altered ciphertext fails the query."""
    return aes_decrypt(to_binary(ciphertext, lit("hex")), key, lit("GCM")).cast(
        "string"
    )


def one_way_token(text: ColumnOrName) -> Column:
    """What stands in for ciphertext where no key is set."""
    return concat(lit("ENC:"), digest(text))
