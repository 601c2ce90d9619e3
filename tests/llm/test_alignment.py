"""Tokenizer alignment against a plain version that compares every pair of tokens."""

import hashlib
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tripflow.llm import alignment, bpe


def plain_alignment(texts):
    first = Tokenizer.from_file(bpe.vocabulary_file())
    first.encode_special_tokens = True
    letters = bpe.byte_letters()
    second = sentencepiece.SentencePieceProcessor(model_file=bpe.vocabulary_file("piece_bpe_32k.model"))

    def piece_bytes(i):
        name = second.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if second.is_byte(i) else name.replace("▁", " ").encode()

    def placed(ids, pieces):
        out, at = [], 0
        for i, piece in zip(ids, pieces):
            out.append((i, at, at + len(piece)))
            at += len(piece)
        return out

    rows = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a_ids, b_ids = first.encode(whole.decode(), add_special_tokens=False).ids, second.encode(text or "")
        a_bytes = [bytes(letters[c] for c in first.id_to_token(i)) for i in a_ids]
        b_bytes = [piece_bytes(i) for i in b_ids]
        same = text and b"".join(a_bytes) == whole == b"".join(b_bytes)
        a, b = (placed(a_ids, a_bytes), placed(b_ids, b_bytes)) if same else ([], [])
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = ["|".join(",".join(str(i) for i, s, e in side if low <= s and e <= high) for side in (a, b)) for low, high in zip([0, *cuts], cuts)]
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        rows.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""))
    count = Counter(link for *_, links, _ in rows for link in links)
    most = Counter()
    for (_, j), n in count.items():
        most[j] = max(most[j], n)
    return [(a, b, n, len(links), sum(count[x] == most[x[1]] for x in links), sum(count[x] for x in links), digest) for a, b, n, links, digest in rows]


@pytest.mark.parametrize("block", [40, 1 << 21])
def test_alignment_equals_a_comparison_of_all_tokens(spark, monkeypatch, block):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", block)
    rng = random.Random(1)
    parts = ["the ", "Token", "izers", " ", "  ", "\n", "é", "日本", "\U0001f600", "12", "½", "<|endoftext|>", "<s>", "<0x41>", "▁", "...", "'s", "\t", "\x00", "\x1c"]
    texts = [None, "", " ", "a", "the the the"] + ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, block string, pairs string").repartition(3)
    got = [tuple(r)[1:] for r in alignment.align(docs).orderBy("doc_id").collect()]
    assert got == plain_alignment(texts)
    assert alignment.align(docs.limit(0)).count() == 0
