import re

from worklens.llm import credentials

# Made-up secrets for the test; none of them opens anything.
KEY, DIGEST = "AKIA" + "Z9" * 9, "0f" * 14
TEXTS = [f"password=abc123 {KEY} then {DIGEST}", "secret=token: abcdefgh", "API_KEY : 'xyz987654'", "apikey=short", "token=token=abc",
         f"é😀 passwd:{DIGEST} secret = s3cr3t-value", f"{KEY.lower()} AKIA12 {DIGEST[:23]}", "ab" * 40, None, "",
         "-----BEGIN RSA PRIVATE KEY----- x", "ghp_" + "a1B2" * 10, "see https://me:pass-word@host/x", "TOKEN=\"Tok3n/+=.\" " * 60]
BASE = {"assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
        "access": (r"AKIA[A-Z0-9]+", 0, 20), "hex": (r"[0-9a-f]+", 0, 24)}


def base_by_hand(text):
    found = [(m.start(), rank, kind, m.end()) for rank, (kind, (pattern, group, least)) in enumerate(BASE.items())
             for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_base_kinds_match_the_plain_expressions(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for row in credentials.find_secrets(docs).collect():
        assert [(s.kind, s.start, s.end) for s in row.secrets if s.kind in BASE] == base_by_hand(row.text), row.text


def test_other_kinds_are_found_and_everything_is_masked(spark):
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_chars long")
    kinds = {s.kind for row in credentials.find_secrets(docs).collect() for s in row.secrets}
    assert {"private_key", "repository_token", "url_login"} <= kinds
    masked = {r.doc_id: r for r in credentials.mask_secrets(docs).collect()}
    assert masked[0].text == "<SECRET> <SECRET> then <SECRET>" and masked[0].n_chars == 31
    assert masked[5].text == "é😀 <SECRET> <SECRET>"
    assert masked[3].text == TEXTS[3] and masked[8].text is None


def test_trigram_queries():
    assert credentials.trigram_query("api_?key") == [frozenset(["api", "pi_", "i_k", "_ke", "key"]), frozenset(["api", "pik", "ike", "key"])]
    assert credentials.trigram_query("(abc|xyz)+q") == [frozenset(["abc"]), frozenset(["xyz"])]
    assert credentials.trigram_query("[0-9a-f]{24,}") == [] == credentials.trigram_query("abc|[a-z]*")


def test_odd_tables(docs, no_docs):
    assert credentials.find_secrets(docs).count() == docs.count()
    assert credentials.mask_secrets(no_docs).count() == 0


def test_private_keys_are_masked_as_a_whole(spark):
    # Made-up keys for the test: the lines repeat a few letters.
    lines = ["MIIE" + "aB3+" * 15] * 400 + ["Zz9/" * 5 + "Q=="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    fields = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0F0F", ""]
    texts = ["\n".join(["Before", begin, *lines, end, "and after"]), "\n".join(["Before", begin, *fields, *lines, end, "and after"]),
             "\n".join(["Before", begin, *lines, "and after"]), "\n".join(["Before", begin, *fields, *lines, "and after"]),
             " ".join(["Before", begin, *lines, "and after"]), "\\n".join(['Before "', begin, *lines, end, '" and after']),
             "\\n".join(['Before "', begin, *lines]) + '" and after']
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    for row in credentials.mask_secrets(docs).collect():
        assert re.fullmatch(r"Before\W*<SECRET>\W*(n\W*)?and after", row.text.replace("\\n", " ")), (row.doc_id, row.text[:200])
