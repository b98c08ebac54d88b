"""Labels for the secret scan's training. All keys and passwords here are made up for the test."""

from trendlens.llm import secret_labels, secret_scan


def test_labels_know_issuers_and_names_and_leave_out_unclear_findings(spark):
    key = "k3yQ" * 6
    cases = {
        f'"password": "{key}"': True, f'"token": "{key}"': True, f'aws_secret_access_key = "{key}"': True,
        f"secret_key: {key}": True, f"Authorization: Bearer {key}": True, "ghp_" + "a1B2" * 9: True,
        "AKIA" + "Q7" * 8: True, "card 4000123412341234 here": False, "call getElementFromIdentifier now": False,
        "set MAXIMUM_LINE_LENGTH here": False, "WORDS! SHOUTEDLOUDLYALOUD! WORDS": False, f"sha256: {'0a1b' * 16}": False,
        "password = ${DATABASE_PASSWORD}": False, f"a run {'0a1b' * 10} alone": None, "password: sunshine": None,
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id bigint, text string")
    found = secret_scan.find_candidates(docs)
    got = {r.doc_id: r.is_secret for r in secret_labels.label(found).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())
    assert {r.doc_id for r in secret_labels.labelled_findings(found).collect()} == {
        i for i, x in enumerate(cases.values()) if x is not None}


def test_rare_secrets_are_always_in_the_training_set(spark, monkeypatch):
    monkeypatch.setattr(secret_labels, "TRAINING_FINDINGS", 10)
    docs = spark.range(2000).selectExpr(
        "id as doc_id", "if(id = 700, 'token = \"k3yQk3yQk3yQk3yQk3yQ\"', concat('number ', 4000123412340000 + id)) as text")
    got = secret_labels.labelled_findings(secret_scan.find_candidates(docs)).where("before != ''").collect()
    assert sorted(r.is_secret for r in got) == [False] * 5 + [True]
