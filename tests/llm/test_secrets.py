import re

from pyspark.sql import functions as F

from lapis.llm import secrets

#: Made up for the test; none of these is a real credential.
TEXTS = [
    None, "", "nothing", "password=abcdefgh token: 'short' AKIAABCDEFGHIJKL123 é PASSWORD : \"Zm9vYmFyYmF6\"",
    "0123456789abcdef0123456789abcdef", "x" * 200_000 + "\U0001F600 secret=" + "a1" * 40, "token=secret:abcdefghij api-key apikey==12345678",
    "-----BEGIN RSA PRIVATE KEY-----", "ab " * 50 + "f" * 33 + "\n" + "e" * 31, "AKIA AKIAshort AKIAAAAAAAAAAAAAAA",
]
PATTERNS = {
    "assign": (r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16), "hex": (r"[0-9a-f]+", 0, 32),
}


def brute(text):
    found = [(m.start(), n, kind, m.end()) for n, (kind, (p, group, least)) in enumerate(PATTERNS.items()) for m in re.finditer(p, text or "") if len(m[group]) >= least]
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))


def test_findings_equal_a_plain_search(documents, tmp_path):
    ledger, rows = str(tmp_path / "ledger"), [*enumerate(TEXTS), (3, TEXTS[3]), (None, TEXTS[4])]
    for _ in range(2):
        found = secrets.find_secrets(documents(rows), ledger)
        got = found.select("doc_id", secrets.written(found["findings"], tuple(PATTERNS)).alias("base"), secrets.written(found["findings"]).alias("all")).collect()
        assert sorted((str(r.doc_id), r.base) for r in got) == sorted((str(k), brute(t)) for k, t in rows)
    assert {r.doc_id: r.all for r in got}[7] == "private_key:0:31"
    assert secrets.find_secrets(documents([]), ledger).count() == 0


def test_only_unseen_texts_and_rules_are_scanned(spark, documents, tmp_path):
    ledger = str(tmp_path / "ledger")
    lines = lambda: sorted(len(r.rules) for r in spark.read.parquet(ledger).collect())
    secrets.scan_texts(documents([(1, "a"), (2, "a"), (3, None)]), ledger, secrets.BASE_RULES)
    assert lines() == [3, 3]
    secrets.scan_texts(documents([(1, "a"), (4, "b")]), ledger, secrets.BASE_RULES)
    assert lines() == [3, 3, 3]
    secrets.scan_texts(documents([(1, "a")]), ledger, secrets.RULES)
    assert lines() == [3, 3, 3, 3]


def test_redaction_keeps_the_rest(documents, tmp_path):
    got = {r.doc_id: r.text for r in secrets.redact_secrets(documents(enumerate(TEXTS)), str(tmp_path / "l")).collect()}
    assert got[3] == "[SECRET] token: 'short' [SECRET] é [SECRET]\""
    assert got[4] == "[SECRET]" and got[0] is None and got[2] == "nothing"


def test_redaction_leaves_nothing_of_a_private_key(documents, tmp_path):
    # The keys are made up for the test: base64 digits in the shape of a key.
    lines = ["MIIE" + "aB3/" * 15, "x+9Z" * 16, "Qk7w" * 16, "c2hvcnQ="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    locked = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0A1B2C3D4E5F", ""]
    whole, cut = [begin, *lines, end], [begin, *lines]
    texts = {
        "lines": ("\n".join(whole), "\nafter it"), "windows": ("\r\n".join(whole), "\r\nafter it"), "escaped": ("\\n".join(whole), '\\n"}'),
        "indented": ("\n    ".join(whole), "\nafter it"), "one line": (" ".join(whole), " after it"), "locked": ("\n".join([begin, *locked, *lines, end]), " after it"),
        "quoted": ('\\n" +\n"'.join(whole), '";'), "no end": ("\n".join(cut), "\nafter it"), "no end, locked": ("\n".join([begin, *locked, *lines]), "\nafter it"),
        "no end, escaped": ("\\n".join(cut), '"}'), "broken off": ("\n".join([begin, *lines])[:-70], ""), "broken off early": (f"{begin}\nMIIEab", ""),
        "only named": (begin, " is how it begins"), "named last": (begin, "\nafter it\n\n"), "two": ("\n".join(whole), f" and {begin}, too"),
    }
    rows = [(k, f"before {key}{after}") for k, (key, after) in enumerate(texts.values())]
    got = {r.doc_id: r.text for r in secrets.redact_secrets(documents(rows), str(tmp_path / "l")).collect()}
    assert {name: got[k] for k, name in enumerate(texts)} == {name: f"before [SECRET]{after.replace(begin, '[SECRET]')}" for name, (_, after) in texts.items()}


def test_a_first_scan_starts_no_python_workers(spark, tmp_path, monkeypatch):
    rows = spark.range(3).select(F.col("id").alias("doc_id"), F.lit("nothing").alias("text"))
    monkeypatch.setattr(type(spark), "createDataFrame", None)  # its rows come from Python workers
    assert secrets.find_secrets(rows, str(tmp_path / "ledger")).count() == 3
