"""Random keys after the usual names of credentials."""

from stationflow.llm import secret_scan


def test_random_keys_after_usual_names_are_found(spark):
    # Credentials made up for this test.
    key = "q7Zr9LmX2vKp8TsW4yBn6Hd3"
    texts = [f"SECRET_KEY = '{key}'", f"DB_PASSWORD_PROD={key}", f'"token" => "{key}"', f"API key: {key}", f"the password is {key}",
             f"old passwd NotImplementedError: {key}", f"the colour is {key}", "the password is isinstance_staticmethod"]
    rows = secret_scan.redact(secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    found = {r.doc_id: r.text for r in rows.collect()}
    assert [found[i] for i in range(6)] == [t.replace(key, "[NOVEL]") for t in texts[:6]]
    assert [found[i] for i in (6, 7)] == texts[6:]
