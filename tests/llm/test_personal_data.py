import random
import re

from shoplayer.llm.personal_data import anchors, find_personal_data, spans


def luhn(digits):
    total = 0
    for k, d in enumerate(reversed(digits)):
        d = int(d) * (1 + k % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


FORMS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def test_anchors_find_what_a_full_scan_finds():
    rng = random.Random(9)
    # Made-up fragments; the card numbers are test numbers that no bank gives out.
    parts = ["a.b@c.de", "x@y", "@", ".", "..", "1", "25", "255", "256", " ", "-", "+", "+49 (30) 1234-567", "4111 1111 1111 1111",
             "4111111111111111", "378282246310005", "10.0.0.1", "1.2.3.4.5", "z", "ü", "://", "(", "0000", "@a.b", "iban DE89370400440532013000"]
    automaton, seen = anchors(), dict.fromkeys(FORMS, 0)
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(1, 9)))
        found = spans(text, automaton)
        for kind, (pattern, valid) in FORMS.items():
            want = [(kind, m.start(), m.end()) for m in re.finditer(pattern, text) if valid(m[0])]
            assert [s for s in found if s[0] == kind] == want, text
            seen[kind] += len(want)
    assert min(seen.values()) > 100


def test_cues_and_logins():
    # An invented account and login.
    text = "IBAN: DE89 3704 0044 0532 0130 00, account no 12345678 or ftp://me:pw@host.example/x"
    found = [(k, text[a:b]) for k, a, b in spans(text, anchors()) if k in ("account", "login")]
    assert found == [("account", "DE89 3704 0044 0532 0130 00"), ("account", "12345678"), ("login", "ftp://me:pw@host.example")]


def test_odd_rows(odd, none):
    found = find_personal_data(odd)
    assert found.columns == [*odd.columns, "personal"]
    assert all(r.personal == [] for r in found.collect())
    assert find_personal_data(none).count() == 0
