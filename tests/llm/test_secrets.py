import random
import re
import time

from corpus import SCHEMA
from shoplayer.llm.secrets import find_secrets

FORMS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 12),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 16),
}


def scan(spark, texts):
    rows = [(k, t, "en", "s", 0, "", 0, "") for k, t in enumerate(texts)]
    return {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in find_secrets(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_known_forms_match_a_full_scan(spark):
    rng = random.Random(6)
    # Made-up fragments of invented credentials.
    parts = ["password", "Secret", "api_key", "APIKEY", "token", "=", ":", " ", "'", '"', "abcdef012345", "AKIA", "AKIAQWERTYUIOP1234", "é",
             "\U0001f600", "0123456789abcdef", "x", "hunter2hunter2", "\n"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 12))) for _ in range(3000)]
    found = scan(spark, texts)
    seen = dict.fromkeys(FORMS, 0)
    for k, text in enumerate(texts):
        want = sorted((m.start(), n, m.end(), kind) for n, (kind, (pattern, valid)) in enumerate(FORMS.items())
                      for m in re.finditer(pattern, text) if valid(m))
        assert [s for s in found[k] if s[0] != "random"] == [(kind, a, b) for a, _, b, kind in want], text
        for *_, kind in want:
            seen[kind] += 1
    assert min(seen.values()) > 100


def test_random_strings_stand_out_from_written_ones(spark):
    rng = random.Random(8)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    keys = ["".join(rng.choice(letters) for _ in range(44)) for _ in range(200)]  # made-up keys
    written = ["-".join(rng.choice(["annual", "report", "version", "section", "summary", "2024", "draft"]) for _ in range(7)) + "-7" for _ in range(600)]
    found = scan(spark, [f"see {x} here" for x in keys + written])
    hits = [any(s[0] == "random" for s in found[k]) for k in range(len(keys) + len(written))]
    assert sum(hits[:len(keys)]) > 0.9 * len(keys)
    assert sum(hits[len(keys):]) < 0.02 * len(written)


def test_random_letters_stand_out_without_a_digit(spark):
    rng = random.Random(9)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    # Made-up keys of letters alone.
    keys = ["".join(rng.choice(letters) for _ in range(n)) for letters, n in ((upper + upper.lower(), 32), (upper + upper.lower(), 400), (upper.lower(), 128)) for _ in range(70)]
    written = ["-".join(rng.choice(["annual", "report", "version", "section", "summary", "final", "draft"]) for _ in range(7)) for _ in range(600)]
    found = scan(spark, [f"see {x} here" for x in keys + written])
    hits = [("random", 4, 4 + len(x)) in found[k] for k, x in enumerate(keys + written)]
    assert sum(hits[:len(keys)]) > 0.9 * len(keys)
    assert sum(hits[len(keys):]) < 0.02 * len(written)


def test_odd_rows(odd, none):
    found = find_secrets(odd).collect()
    assert len(found) == odd.count() and all(r.secrets == [] for r in found)
    assert find_secrets(none).count() == 0


def test_time_grows_with_the_matches_of_a_text(spark):
    """Positions stay exact over many blocks, and four times the matches take nowhere near 16 times as long."""
    took = {}
    for n in (100, 10_000, 40_000):
        began = time.perf_counter()
        spans = scan(spark, ["é 0123456789abcdef" * n])[0]  # not a secret, made up for the test
        took[n] = time.perf_counter() - began
        assert [s for s in spans if s[0] == "hex"] == [("hex", 18 * k + 2, 18 * k + 18) for k in range(n)]
    assert took[40_000] < 8 * took[10_000]
