"""Secret scans and benchmark decontamination against plain Python over all positions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from taxilens.llm import decontamination, secrets

#: The three patterns and the least length of what they match (of the value, for an assignment).
PATTERNS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]+)", 16),
}


def plain_spans(text: str) -> list[tuple[int, str, int]]:
    found = [(m.start(), list(PATTERNS).index(kind), kind, m.end()) for kind, (pattern, least) in PATTERNS.items()
             for m in re.finditer(pattern, text, re.ASCII) if len(m[1]) >= least]
    return [(start, kind, end) for start, _, kind, end in sorted(found)]


def masked(text: str, spans: list[tuple[int, int]]) -> str:
    parts, done = [], 0
    for start, end in spans:
        if start >= done:
            parts += [text[done:start], "[secret]"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def test_pattern_spans_and_masks_equal_a_plain_scan(spark):
    # Invented credentials in texts with characters of one to four bytes, some overlapping, some too short.
    draw = random.Random(3)
    pieces = ["é", "😀", " ", "\n", "/", "word", "token=", "api_key: '", "AKIA" + "Q7" * 8, "AKIAB", "0123456789abcdef" * 2, "beef",
              "secret = feedfacefeedface", "x" * 15, "."]
    texts = {i: "".join(draw.choice(pieces) for _ in range(draw.randrange(60))) for i in range(300)}
    texts[300] = "é" + "/".join(hashlib.md5(str(i).encode()).hexdigest() for i in range(3000))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {row["doc_id"]: row["secrets"] for row in secrets.find_secrets(docs).collect()}
    for i, text in texts.items():
        assert [(s["start"], s["kind"], s["end"]) for s in found[i] if s["kind"] != "random"] == plain_spans(text)
    changed = {row["doc_id"]: row["text"] for row in secrets.mask_secrets(docs).collect()}
    assert changed == {i: masked(text, [(s["start"], s["end"]) for s in found[i]]) for i, text in texts.items()}


def best_share(doc: list[str], item: list[str]) -> float:
    """The largest share of the item's five-word windows within any stretch half as long again as the item."""
    windows = [tuple(item[i:i + 5]) for i in range(len(item) - 4)]
    reach = len(windows) + len(windows) // 2
    held = [{i for i, w in enumerate(windows) if w == tuple(doc[d:d + 5])} for d in range(len(doc) - 4)]
    return max((len(set().union(*held[max(0, d - reach):d + 1])) for d in range(len(held))), default=0) / len(windows)


def test_benchmark_items_count_only_in_one_place(spark):
    draw = random.Random(8)
    filler = lambda n: [f"w{chr(97 + draw.randrange(26))}{chr(97 + draw.randrange(26))}" for _ in range(n)]
    items = {i: [f"q{chr(97 + i)}{chr(97 + j)}" for j in range(12 + 5 * i)] for i in range(6)}
    docs = {}
    for i, item in items.items():
        windows = [item[j:j + 5] for j in range(len(item) - 4)]
        scattered = [word for w in draw.sample(windows, len(windows)) for word in w + filler(40)]
        docs |= {10 * i: scattered, 10 * i + 1: filler(90) + item + filler(90), 10 * i + 2: scattered + item}
        for k, gap in enumerate((1, 3, 6, 12, 40), 3):
            at = draw.randrange(5, len(item) - 5)
            docs[10 * i + k] = filler(20) + item[:at] + filler(gap) + item[at:] + filler(5)
    expected = {(d, i): share for d, doc in docs.items() for i, item in items.items()
                if (share := best_share(doc, item)) >= 0.8}
    found = decontamination.contaminated(
        spark.createDataFrame([(d, " ".join(doc)) for d, doc in docs.items()], "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(item)) for i, item in items.items()], "item_id long, text string"))
    assert {(row["doc_id"], row["item_id"]): row["share"] for row in found.collect()} == expected
    assert all((10 * i, i) not in expected and (10 * i + 1, i) in expected for i in items)
