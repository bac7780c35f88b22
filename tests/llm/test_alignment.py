"""Token groups, links and their counts against plain loops over the same tokens."""

from __future__ import annotations

import hashlib
from collections import Counter

from tokenizers import Tokenizer

from registry_lake.llm import alignment


def test_alignment_equals_plain_loops(spark, docs, nothing, texts):
    files = alignment.vocabulary_files()
    first, second = alignment.byte_level(files[0]), alignment.sentence_pieces(files[1])
    odd = ["<|endoftext|> <s> </s> <unk>", "a\x00b ▁ é 😀\r\n\n  ² ١٢ \x85", "  two  spaces ", "tab\t\ttab", "é ﬁ"]
    table = docs.select("doc_id", "text").unionByName(spark.createDataFrame([(100 + i, t) for i, t in enumerate(odd)], "doc_id long, text string"))
    library = Tokenizer.from_str(files[0].decode())
    library.encode_special_tokens = True

    found, counts = {}, Counter()
    rows = [(r["doc_id"], r["text"]) for r in table.collect()]
    for i, text in rows:
        raw, sides = f" {text}".encode(), []
        for ids, pieces in ((library.encode(f" {text}", add_special_tokens=False).ids, first.pieces), (second.encode([text or ""])[0], second.pieces)):
            parts, end, ends = [pieces[k].as_py() for k in ids], 0, []
            for part in parts:
                end += len(part)
                ends.append(end)
            sides.append((ids, ends, b"".join(parts) == raw))
        found[i] = (0, 0, [], "")
        if text and all(s[2] for s in sides):
            (a, ends_a, _), (b, ends_b, _) = sides
            links, groups, x, y = [], [], 0, 0
            for end in sorted(set(ends_a) & set(ends_b)):
                p, q = ends_a.index(end, x), ends_b.index(end, y)
                groups.append(",".join(map(str, a[x : p + 1])) + "|" + ",".join(map(str, b[y : q + 1])))
                links.append((a[p], b[q]))
                x, y = p + 1, q + 1
            found[i] = (len(a), len(b), links, hashlib.sha256(";".join(groups).encode()).hexdigest())
        counts.update(found[i][2])
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    got = alignment.alignment_statistics(table, files).collect()
    assert len(got) == len(rows)
    for r in got:
        n_a, n_b, links, digest = found[r["doc_id"]]
        usual = sum(counts[x] == best[x[1]] for x in links)
        assert tuple(r)[1:] == (n_a, n_b, len(links), len(links), usual, sum(counts[x] for x in links), digest)
    assert found[100][2] and found[9][2] and not found[0][2]
    assert alignment.alignment_statistics(nothing, files).count() == 0
