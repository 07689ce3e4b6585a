"""Base spans against plain regular expressions; trees on other spellings. All data is made up."""

import hashlib
import random
import re

from tripwire.llm.personal import proposals, KINDS, base_spans, find_personal_data, learn_spans, luhn, redact

_PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _plain(text):
    out = []
    for kind, pattern in _PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and any(int(p) > 255 for p in m[0].split(".")):
                continue
            if kind == "card" and not (16 <= len(digits) <= 19 and luhn(digits)) or kind == "phone" and not 8 <= len(digits) <= 15:
                continue
            out.append((kind, *m.span()))
    return out


def _card(rng):
    body = "".join(rng.choices("0123456789", k=15))
    return next(body + d for d in "0123456789" if luhn(body + d))


def test_luhn():
    assert luhn("4111111111111111") and not luhn("4111111111111112")


def test_base_spans_equal_the_patterns():
    rng = random.Random(1)
    pieces = ["a.b@c", "@", ".de", "x-y.org", "1.2.3.4", "256.1.1.1", ".", "é", " ", "-", "+49 (30) 12", "345-678", "%", "@@", "0007.1.1.1"]
    for _ in range(4000):
        text = "".join(rng.choice([*pieces, _card(rng), str(rng.randrange(10**6))]) for _ in range(rng.randint(0, 12)))
        assert [tuple(s) for s in base_spans(text)] == _plain(text), text


def test_long_runs_take_linear_time():
    assert base_spans("1" * 300_000 + "a." * 150_000 + "@" * 100_000) == []


def _texts(rng, n):
    word = lambda: "".join(rng.choices("abcdehnorst", k=rng.randint(2, 8)))
    for i in range(n):
        phone = f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(10**4):04}"
        data = rng.choice([f"{word()}.{i}@mail.example.com", f"10.{i % 256}.7.9", _card(rng), phone, f"order {rng.randrange(10**15, 10**16)}", word()])
        yield " ".join([*(word() for _ in range(12)), data, *(word() for _ in range(12))])


def test_trees_add_other_spellings_and_keep_base_spans(spark):
    rng = random.Random(2)
    rows = [(i, t, "x") for i, t in enumerate(_texts(rng, 1500))]
    odd = {5000: None, 5001: "", 5002: "write to jo.smith [at] mail [dot] example [dot] com please", 5003: "meet at the. corner",
           5004: "tel (437) 555-0689 or later", 5005: "w " * 200_000 + "a@b.cd", 5006: "a@b.cd"}
    docs = spark.createDataFrame(rows + [(i, t, None) for i, t in odd.items()] + [(5006, "a@b.cd", "y")], "doc_id long, text string, spans string")
    got = find_personal_data(spark, docs, learn_spans(spark, docs)).collect()
    assert len(got) == docs.count()
    texts = {**{i: t for i, t, _ in rows}, **odd}
    for r in got:
        base = _plain(texts[r.doc_id] or "")
        assert [r[f"n_{k}"] for k in KINDS] == [sum(b[0] == k for b in base) for k in KINDS]
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in base)
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert {*filter(None, joined.split(","))} <= {*filter(None, r.spans.split(","))}
    by_id = {r.doc_id: r for r in got}
    assert by_id[5002].redacted == "write to [EMAIL] please" and by_id[5003].spans == ""
    assert by_id[5004].redacted == "tel [PHONE] or later" and by_id[5000].redacted is None


def _found(spark, spellings, n=1500):
    """Share of made-up data in other spellings that is redacted, in texts of which every other one has some."""
    rng = random.Random(3)
    rows = [(i, f"{t} so {rng.choice(spellings)(rng)} then" if i % 2 else t) for i, t in enumerate(_texts(rng, n))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.redacted for r in find_personal_data(spark, docs, learn_spans(spark, docs)).collect()}
    orders = {i: m[1] for i, t in rows if (m := re.search("order ([0-9]+)", t))}
    assert sum("order [" in got[i] for i, number in orders.items() if not luhn(number)) <= 0.02 * len(orders)
    return sum(bool(re.search(r"so \[[A-Z]+\] then$", got[i])) for i in range(1, n, 2)) / (n // 2)


def test_common_loose_spellings_are_found(spark):
    assert _found(spark, [lambda r: f"({r.randrange(200, 999)}) 555-{r.randrange(10**4):04}", lambda r: f"jo{r.randrange(999)} [at] mail.example.com"]) > 0.98


def test_national_phone_numbers_are_found(spark):
    pairs = lambda r: " ".join(["01", *(f"{r.randrange(100):02}" for _ in range(4))])
    assert _found(spark, [pairs, lambda r: f"020 7946 0{r.randrange(1000):03}"]) > 0.98


def test_redact_merges_overlaps():
    from tripwire.llm.personal import Span
    assert redact("abcdefgh", [Span("card", 3, 6), Span("phone", 1, 5)]) == "a[PHONE]gh"


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert find_personal_data(spark, empty, learn_spans(spark, empty)).count() == 0


def test_a_long_name_before_an_at_sign_is_whole():
    name = "n" * 700  # made up for the test
    assert ("email", 4, 4 + 700 + 12) in [(s.kind, s.start, s.end) for s in proposals(f"To: {name}@example.com")]
