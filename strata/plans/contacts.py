"""Marketing contacts: identity keys for matching, masked extracts, segment ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.governance import mask_columns
from strata.sources.tables import read_table


def _contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "contacts")


def _clean(c: str) -> Column:
    t = F.trim(F.col(c))
    return F.when(t != "", t)


def identity_key() -> Column:
    """Best available identity key after normalisation.

    Name and email are trimmed and lower-cased, the phone keeps its digits,
    blanks are NULL.  The key is the first complete one of name+email,
    name+phone, name+postcode, email, phone.
    """
    name = F.lower(_clean("name"))
    email = F.lower(_clean("email"))
    phone = F.regexp_replace(_clean("phone_number"), r"[^0-9]", "")
    postal = _clean("postal_code")
    return F.coalesce(F.concat(name, email), F.concat(name, phone), F.concat(name, postal), email, phone)


def keyed_contacts(contacts: DataFrame) -> DataFrame:
    """Contacts with ``identity_hash`` (SHA-1 of the key); contacts without a key dropped."""
    return contacts.withColumn("identity_hash", F.sha1(identity_key())).where(
        F.col("identity_hash").isNotNull())


def identity_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (segment, identity hash) pairs with the number of contacts behind each."""
    keyed = keyed_contacts(_contacts(spark, data_dir))
    return keyed.groupBy("segment_name", "identity_hash").agg(F.count_distinct("id").alias("n_contacts"))


def mark_processed(contacts: DataFrame) -> DataFrame:
    """The contact table with ``is_processed`` set for contacts that produced a key."""
    return contacts.withColumn("is_processed", F.when(identity_key().isNotNull(), F.lit(True)).otherwise(F.col("is_processed")))


def write_identity_lookup(spark: SparkSession, data_dir: str, lookup_root: str, contacts_root: str) -> None:
    """Write the identity lookup input and the contact table with used contacts marked processed.

    Both are new versions; the contact version is written only after the
    lookup version committed.
    """
    from strata.sources.sinks import VersionedTable
    VersionedTable(spark, lookup_root).write(identity_keys(spark, data_dir))
    VersionedTable(spark, contacts_root).write(mark_processed(_contacts(spark, data_dir)))


# Column policy of the masked contact extract: output -> (mask, source).
CONTACT_MASKS = {
    "email_hash": ("sha256", "email"),
    "phone_last4": ("last4", "phone_number"),
    "postal_code_prefix": ("first2", "postal_code"),
    "name": ("nullify", "name"),
}


def mask_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every contact row with the column masks applied."""
    masked = mask_columns(_contacts(spark, data_dir), CONTACT_MASKS)
    return masked.select("id", "segment_name", "email_hash", "phone_last4", "postal_code_prefix", "name",
                         "is_processed")


def resolve_segments(id_map: DataFrame | None, pairs: DataFrame) -> DataFrame:
    """Upsert (segment, identity hash, resolved id) rows into an id table.

    A pair has one row: its newly resolved id replaces the one it had, the
    smallest if several come at once.  Other pairs stay as they are.
    """
    pair = ["segment_name", "identity_hash"]
    fresh = pairs.groupBy(*pair).agg(F.min("resolved_id").alias("resolved_id"))
    if id_map is None:
        return fresh
    return id_map.join(fresh.select(*pair), pair, "left_anti").unionByName(fresh)


def reset_segment(id_map: DataFrame, segment: str) -> DataFrame:
    """The id table without the rows of ``segment`` (before it is matched again)."""
    return id_map.where(~F.col("segment_name").eqNullSafe(F.lit(segment)))


# ---------------------------------------------------------------- SQL of the same results (tests)

_KEY_SQL = """coalesce(
  lower(nullif(trim(name), '')) || lower(nullif(trim(email), '')),
  lower(nullif(trim(name), '')) || regexp_replace(nullif(trim(phone_number), ''), '[^0-9]', '', 'g'),
  lower(nullif(trim(name), '')) || nullif(trim(postal_code), ''),
  lower(nullif(trim(email), '')),
  regexp_replace(nullif(trim(phone_number), ''), '[^0-9]', '', 'g'))"""

IDENTITY_KEYS_SQL = f"""
SELECT segment_name, sha1({_KEY_SQL}) AS identity_hash, count(DISTINCT id) AS n_contacts
FROM contacts WHERE {_KEY_SQL} IS NOT NULL GROUP BY 1, 2
"""

MASK_CONTACTS_SQL = """
SELECT id, segment_name, sha256(email) AS email_hash, right(phone_number, 4) AS phone_last4,
       left(postal_code, 2) AS postal_code_prefix, CAST(NULL AS VARCHAR) AS name, is_processed
FROM contacts
"""
