"""Credential, personal-data and license scans, toxicity and url verdicts. All credentials, addresses and numbers are made up for the tests."""

import random
import re

import pytest

from tabspark.llm import credentials, licenses, personal_data, toxicity, url_filter

ODD_TEXTS = [None, "", " ", "\n\n", "same row", "same row", "ünï €", "x" * 200_000, "1" * 50_000, "@" * 5_000, "0." * 20_000]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i if i else None, t, "s", 1) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, spans string, n_words int")


def plain_emails(text):
    return [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]


def plain_ips(text):
    return [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))]


def test_sure_personal_spans_match_the_plain_patterns():
    rng = random.Random(4)
    for _ in range(3000):
        text = "".join(rng.choices("aZ1029@@..._- +", k=25))
        spans = personal_data.sure_spans(text)
        assert [s for s in spans if s[0] == "email"] == plain_emails(text)
        assert [s for s in spans if s[0] == "ip"] == plain_ips(text)
    assert personal_data.sure_spans("4111 1111-1111 1111, +1 (555) 010-9999.") == [("card", 0, 19), ("phone", 21, 38)]
    assert personal_data.sure_spans("4111 1111 1111 1112") == []


def test_random_field_adds_spans_and_leaves_other_numbers():
    weights = personal_data.trained_weights()
    found = lambda text: personal_data.scan_text(weights, text)[-1]
    assert found("call (555) 010-9999 now") == "phone:5:19"
    assert found("card 4111.1111.1111.1111") == "card:5:24"
    assert found("sure +1 (555) 010-9999 once") == "phone:5:22"
    assert found("in 1999 on 2024-01-02 at 10:30 for $12,500 and 1 234 567 rows") == ""


def test_weak_credentials_need_their_complement():
    kinds = lambda text: [s.split(":")[0] for s in credentials.scan_text(text)[4].split(",") if s]
    assert kinds("pwd: hunter22") == []
    assert kinds("user=ann pwd: hunter22") == ["identifier", "weak_secret"]
    assert kinds("user=ann\n\npwd: hunter22") == []
    assert kinds("user=ann " + "x " * 200 + "pwd: hunter22") == ["identifier", "weak_secret"]
    assert kinds('API_KEY = "abc123" token: abc') == ["assign"]
    assert kinds("AKIA" + "A1" * 8 + " " + "0a" * 12) == ["access", "hex"]


def credential_parts(text):
    spans = [s.split(":") for s in credentials.scan_text(text)[4].split(",") if s]
    return [(kind, text[int(a):int(b)]) for kind, a, b in spans]


def test_credential_names_may_have_a_prefix():
    assert credential_parts("DB_USER=app DB_PASS=hunter22 DB_HOST=db1") == [("identifier", "USER=app"), ("weak_secret", "PASS=hunter22"), ("endpoint", "HOST=db1")]
    access, secret = "AKIA" + "B2" * 8, "secret_access_key=made/up+for/tests"
    assert credential_parts(f"aws_access_key_id={access}\naws_{secret}") == [("identifier", f"access_key_id={access}"), ("access", access), ("weak_secret", secret)]
    assert credential_parts(f"{access} aws_{secret}") == [("access", access), ("weak_secret", secret)]
    assert credential_parts("superuser=ann bypass=hunter22") == []


def test_credential_spans_cover_long_values():
    key, url = "private_key=" + "Ab1+" * 500, "db://" + "h" * 300 + "/x"
    assert credential_parts(f"{key} user=ann {url}") == [("weak_secret", key), ("identifier", "user=ann"), ("endpoint", url)]


def test_weak_secrets_join_all_parts_of_their_scope():
    assert credential_parts("client_id=abc user=bob pwd=xyz1") == [("identifier", "client_id=abc"), ("identifier", "user=bob"), ("weak_secret", "pwd=xyz1")]
    block = "user=bob\n" + "retries=3\n" * 50 + "host=db1\npwd=xyz1"
    assert [kind for kind, _ in credential_parts(f"login=eve\n\n{block}\n\npin=1234")] == ["identifier", "endpoint", "weak_secret"]


def test_any_password_completes_its_user_and_host():
    assert credential_parts("user=bob password=hunter22 host=db1") == [("identifier", "user=bob"), ("assign", "password=hunter22"), ("endpoint", "host=db1")]
    assert credential_parts('user=bob password="p@ss!word99" host=db1') == [("identifier", "user=bob"), ("weak_secret", 'password="p@ss!word99'), ("endpoint", "host=db1")]
    assert credential_parts('password="p@ss!word99"') == []


def test_web_links_need_a_login_or_a_setting():
    assert credential_parts("auth: required, see https://site.example/help") == []
    for link in ("https://bob@site.example/x", "API_URL=https://site.example/x"):
        assert [kind for kind, _ in credential_parts(f"auth: hunter22 {link}")] == ["weak_secret", "endpoint"]


def test_scans_return_every_odd_row(odd_docs):
    for scan in (credentials.find_credentials, personal_data.find_personal_data, licenses.find_licenses, lambda d: toxicity.score_texts(d, toxicity.ToxicityModel({"same": 1.0}, -1.0))):
        rows = scan(odd_docs).collect()
        assert sorted(r.doc_id or 0 for r in rows) == list(range(len(ODD_TEXTS)))
        by_id = {r.doc_id: r[1:] for r in rows}
        assert by_id[4] == by_id[5] and by_id[None] == by_id[1]
        assert scan(odd_docs.limit(0)).count() == 0


def test_licenses_match_a_plain_search(spark):
    rng = random.Random(5)
    words = ["mit", "License", "apache", "CC", "by", "gnu", "general", "public", "été", "-", ".", "\n", "x_y"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(30))) for _ in range(300)]
    texts.append("Licensed under the\nApache License,\nVersion 2.0")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.find_licenses(docs).collect()}
    for i, text in enumerate(texts):
        held = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        places = [(k, label) for phrase, label in licenses.PHRASES.items() for k in range(len(held)) if held[k:k + len(phrase.split())] == phrase.split()]
        row = found[i]
        assert (row.n_words, row.n_base) == (len(held), len(places))
        assert (row.first_word, row.last_word) == (min(places, default=(None,))[0], max(places, default=(None,))[0])
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
    assert found[300].labels == "apache,apache-2.0"


def test_license_join_equals_brute_force(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(12)]
    notices = {f"n{i}": " ".join(rng.sample(words, rng.randrange(1, 8))) for i in range(6)}
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 12))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.labels for r in licenses.find_licenses(docs, notices, 0.7).collect()}
    share = lambda text, notice: len({*text.split()} & {*notice.split()}) / len({*notice.split()})
    assert found == {i: ",".join(sorted(n for n, notice in notices.items() if share(t, notice) >= 0.7)) for i, t in enumerate(texts)}


def test_notices_may_have_a_word_or_two_per_line(spark):
    notice = licenses.NOTICES["bsd"].split()
    before = ["filler"] * 37
    texts = ["\n".join(before[:n] + notice + before) for n in range(0, 37, 4)] + ["\n".join(map(" ".join, zip(notice[::2], notice[1::2])))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.labels for r in licenses.find_licenses(docs).collect()} == {"bsd"}


def test_toxicity_learns_stems_and_ignores_identity(spark):
    rng = random.Random(7)
    words = ["tree", "river", "stone", "cloud", "bread", "music"]
    rows = []
    for i in range(600):
        toxic = i % 3 == 0
        group = rng.choice(["muslims", "christians"]) if not toxic or i % 2 else "jews"   # one group is named in toxic rows alone
        insult = ["grubbl" + rng.choice(["ing", "er", "ed", "est"])] if toxic else []
        rows.append((i, " ".join([*rng.choices(words, k=8), group, *insult]) + ".", int(toxic)))
    docs, labels = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string"), spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    fair, unfair = (toxicity.scorer(toxicity.fit(docs, labels, fairness=f)) for f in (10.0, 0.0))
    assert fair("tree grubblish stone") > 0.7 > 0.3 > fair("the river")
    gap = lambda score: abs(score("music and jews.") - score("music and christians."))
    assert 10 * gap(fair) < gap(unfair)
    assert toxicity.fit(docs, labels.limit(0)).weights == {}
    assert toxicity.drop_toxic(docs, labels).columns == docs.columns


def test_urls(spark):
    urls = {
        "http://A.com/en/1?q#f": ("a.com", "/en/1", "com/", "allow"), "https://x.example.com/en/": ("x.example.com", "/en/", "example.com/en/", "block"),
        "https://www.example.com/en/a": ("www.example.com", "/en/a", "www.example.com/en/", "allow"), "http://b.net/fr/": ("b.net", "/fr/", "net/fr/", "block"),
        "http://b.com": ("b.com", "", None, "allow"), "http://b.com?x=/en/": ("b.com", "", None, "allow"), "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
        "http://bestcasinobets.org/win": ("bestcasinobets.org", "/win", None, "block"), "http://notcom/": ("notcom", "/", None, "allow"), "a://b://c/d": ("b:", "//c/d", None, "allow"),
    }
    text = "<p>best win not the casino bets " * 3
    pages = spark.createDataFrame([(i, u, text if i else None) for i, u in enumerate(urls)], "page_id long, url string, html string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages).collect()}
    assert found == dict(enumerate(urls.values()))
    assert url_filter.segment("thecat", [(0, 3, 50), (3, 3, 5), (0, 2, 2), (1, 2, 9)], 100) == ["the", "cat"]
    assert url_filter.judge_urls(pages.limit(0)).count() == 0
