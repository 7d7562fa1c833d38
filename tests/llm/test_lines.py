"""Lines that many documents share, against a count of all lines."""

from __future__ import annotations

import re
from collections import Counter

from skyrank.llm.lines import drop_common_lines

DOCS = "doc_id long, text string, kept string, lines string, row_0 string"


def key(line: str) -> str:
    bare = re.sub(r"^[ \t-\r]+|[ \t-\r]+\Z", "", line)
    return re.sub("[A-Z]+", lambda found: found[0].lower(), bare)


def test_common_lines_go(spark):
    texts = [f"Home\nonly {i}\n\n  home \nÉnd\n" for i in range(3)]
    texts += ["HOME\r\nénd", "home\x0b\n home", "rare\nrare\nrare", "", None, "\n\n", "home"]
    texts.append("\n".join(f"line {i}\nhome" for i in range(20_000)))
    rows = [(i, text, "clash", "clash", "clash") for i, text in enumerate(texts)]
    rows += [(1, texts[1], None, None, None), (None, "pair\nhome", None, None, None), (None, "pair", None, None, None)]
    held = Counter(k for row in rows for k in {key(line) for line in (row[1] or "").split("\n")})
    found = drop_common_lines(spark.createDataFrame(rows, DOCS), min_docs=3).collect()
    expected = []
    for doc, text, _, lines, row_0 in rows:
        split = (text or "").split("\n")
        kept = [line for line in split if not key(line) or held[key(line)] < 3]
        expected.append((doc, text, lines, row_0, "\n".join(kept), len(split), len(split) - len(kept)))
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)


def test_no_documents_and_no_common_lines(spark):
    assert drop_common_lines(spark.createDataFrame([], DOCS)).count() == 0
    alone = drop_common_lines(spark.createDataFrame([(1, "a\nb", "", "", "")], DOCS)).first()
    assert (alone.kept, alone.n_lines, alone.n_dropped) == ("a\nb", 2, 0)
