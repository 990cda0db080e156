import pytest

from strata.plans import contacts
from tests.conftest import assert_same, duck

CASES = [
    (contacts.identity_keys, contacts.IDENTITY_KEYS_SQL),
    (contacts.mask_contacts, contacts.MASK_CONTACTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_key_fallbacks(spark):
    # Made-up contacts covering each fallback key and one without any key.
    rows = [("1", "s", "x", " Ann ", " A@X.COM ", None, None, False),
            ("2", "s", "x", "Bob", "  ", "+1 (555) 12", None, False),
            ("3", "s", "x", "Cy", None, None, "0123", False),
            ("4", "s", "x", None, "d@x.com", "555", None, False),
            ("5", "s", "x", None, None, "5-5-5", None, False),
            ("6", "s", "x", " ", "", None, "9", False)]
    df = spark.createDataFrame(rows, "id string, segment_name string, source_system_name string, name string, "
                               "email string, phone_number string, postal_code string, is_processed boolean")
    keys = {r.id: r.k for r in df.select("id", contacts.identity_key().alias("k")).collect()}
    assert keys == {"1": "anna@x.com", "2": "bob155512", "3": "cy0123", "4": "d@x.com", "5": "555", "6": None}
    marked = {r.id: r.is_processed for r in contacts.mark_processed(df).collect()}
    assert marked == {"1": True, "2": True, "3": True, "4": True, "5": True, "6": False}


def test_new_ids_replace_those_of_known_pairs(spark):
    columns = "segment_name string, identity_hash string, resolved_id string"
    known = spark.createDataFrame([("s", "a", "1"), ("s", "b", "2"), ("t", "a", "3")], columns)
    pairs = spark.createDataFrame([("s", "a", "9"), ("s", "a", "9"), ("s", "c", "4")], columns)
    assert {tuple(r) for r in contacts.resolve_segments(known, pairs).collect()} == {("s", "a", "9"), ("s", "b", "2"), ("t", "a", "3"), ("s", "c", "4")}
