"""The suffix sort behind repeated text removal, against a scan of all strings."""

import random

import pandas as pd

from cartpath.llm.repeated_text import repeats_within


def test_repeats_are_those_of_a_scan_in_corpus_order():
    draw, width = random.Random(1), 30
    for _ in range(100):
        # Made-up texts of two letters, copied and damaged, so that strings repeat in part.
        base = [bytes(draw.choice(b"ab") for _ in range(draw.randint(30, 200))) for _ in range(3)]
        rows = []
        for doc in range(draw.randint(1, 14)):
            text = bytearray(draw.choice(base))
            if draw.random() < 0.6:
                text[draw.randrange(len(text))] = ord("c")
            rows.append((draw.randint(0, 1), doc, draw.choice([0, 5]), bytes(text)))
        seen, want = set(), set()
        for seed, doc, start, body in rows:
            for i in range(len(body) - width + 1):
                string = (seed, body[i : i + width])
                if string in seen:
                    want.add((doc, start + i))
                seen.add(string)
        draw.shuffle(rows)
        found = repeats_within(pd.DataFrame(rows, columns=["seed", "doc_id", "start", "body"]), width)
        assert {(doc, start + i) for doc, start, size in found.itertuples(index=False) for i in range(size - width + 1)} == want
