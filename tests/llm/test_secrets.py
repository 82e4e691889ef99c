from pyspark.sql import functions as F

from stayflow.llm.secrets import secrets_in

# All credentials in this file are made up for the tests.
KEY = "AKIA" + "EXAMPLE0" * 2
OPAQUE = "q7Xk2Lw9Zt4Rb8Vn3Md6Hs1P"


def scan(make_docs, *texts):
    found = make_docs(list(texts)).select("doc_id", secrets_in(F.col("text")).alias("f")).orderBy("doc_id")
    return [r.f for r in found.collect()]


def test_strong_finds_and_their_places(make_docs):
    hexed = "0af3" * 8
    text = f"é PASSWORD: 'hunter2hunter2' then {KEY} and {hexed}"
    found, short = scan(make_docs, text, f"password: token: abcdefghijkl {KEY[:15]} {hexed[:31]}")
    assert (found.n_assign, found.n_access, found.n_hex) == (1, 1, 1)
    a, k, h = text.index("PASSWORD"), text.index(KEY), text.index(hexed)
    assert found.strong == f"assign:{a}:{a + 25},access:{k}:{k + 20},hex:{h}:{h + 32}"
    assert short.strong == ""


def test_weak_parts_need_a_complement_in_their_scope(make_docs):
    near, alone, far = scan(make_docs, f"{KEY} {OPAQUE}", OPAQUE + " a:", f"{KEY} {'word ' * 100}{OPAQUE}")
    assert near.spans == f"access:0:20,opaque:21:{21 + len(OPAQUE)}" and near.n_linked == 1
    assert alone.spans == "" and far.spans == "access:0:20"
    login = "postgres://db.example.com/main user=report password=abc12"
    (found,) = scan(make_docs, login)
    assert found.strong == "" and found.n_linked == 3


def test_secrets_beside_endpoints_and_ordinary_addresses(make_docs):
    address = "postgres://db.internal:5432/app"
    page = "https://example.com/news/2024/why-Quick-brown-foxes-jump-over-7-lazy-dogs"
    beside, before, one, two, own = scan(make_docs, f"{address} {OPAQUE}", f"{OPAQUE} {address}", page, f"{page} and {page}x", f"user={OPAQUE}")
    assert beside.spans == f"endpoint:0:{len(address)},opaque:{len(address) + 1}:{len(address) + 1 + len(OPAQUE)}"
    assert before.n_linked == 2
    assert one.spans == two.spans == own.spans == ""
    key, _ = scan(make_docs, f"{KEY} https://example.com/{OPAQUE}", "")
    assert "opaque" in key.spans and "endpoint" not in key.spans


def test_null_empty_and_long_texts(make_docs):
    null, empty, long = scan(make_docs, None, "", "secret=abcdefgh " * 20_000)
    assert null == empty and null.spans == "" and null.n_assign == 0
    assert long.n_assign == 20_000
    assert make_docs([]).select(secrets_in(F.col("text"))).count() == 0
