"""Phrases, token alignment and secrets against direct computations on small tables.
All texts, names and credentials are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest

from quakelake.llm import jobs, phrases, secret_scan, token_alignment

DDL = "doc_id long, text string, lang string, count string, key string"


def table(spark, rows):
    """Rows of (text, lang) beside columns whose names the operators also use."""
    return spark.createDataFrame([(i, text, lang, "clash", "clash") for i, (text, lang) in enumerate(rows)], DDL)


@pytest.fixture(scope="module")
def rows():
    pick, words = random.Random(5), ["red", "Fox", "ran", "far", "über", "the", "a"]
    made = [" ".join(pick.choices(words, (1, 1, 1, 1, 1, 3, 3), k=40)).replace("far a", "far.\nA").replace("ran the", "ran\tthe,") for _ in range(80)]
    long_text = "Fox ran " * 30_000
    return [(None, "en"), ("", None), (" .\n", "en"), (long_text, "xx")] + [(t, ("en", None, "und", "fr")[i % 4]) for i, t in enumerate(made)]


def counted_phrases(rows, longest, least):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    return {lang: {p: n for p, n in c.items() if n >= least} for lang, c in counts.items()}, total


@pytest.mark.parametrize("longest", [3, 4])
def test_collocations_against_counting_everything(spark, rows, longest):
    counts, total = counted_phrases(rows, longest, 10)
    want = {}
    for lang, found in counts.items():
        kept = []
        for phrase, a in found.items():
            longer = (n for p, n in found.items() if len(p) > len(phrase) and any(p[i : i + len(phrase)] == phrase for i in range(len(p))))
            if len(phrase) > 1 and not any(100 * n >= 50 * a for n in longer):
                cuts = [(10**6 * a * a // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                kept.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:25], 1):
            want[lang, rank] = (phrase.decode(), -a, left, right, total[lang], -score)
    scored = phrases.collocations(phrases.frequent_phrases(table(spark, rows), longest))
    got = {(r.lang, r.rank): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in phrases.best_collocations(scored, 25).collect()}
    assert got == want and len(want) > 50


def test_phrases_of_an_empty_table(spark):
    found = phrases.frequent_phrases(spark.createDataFrame([], DDL))
    assert phrases.collocations(found).collect() == []


def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def test_alignment_against_direct_counts(spark, monkeypatch):
    import sentencepiece
    from tokenizers import Tokenizer

    from quakelake.llm.packing import _byte_letters

    texts = [None, "", " ", "Hello world, hello  worlds!", "Überraschung 漢字 \n\tok", "keeps ▁ apart", "<|endoftext|> </s>", "a" * 5000]
    texts += ["Hello world, hello  worlds!"] * 3 + [f"number {i} of some words" for i in range(40)]
    path_a, path_b = vocabularies()
    bpe, pieces = Tokenizer.from_file(path_a), sentencepiece.SentencePieceProcessor(model_file=path_b)
    bpe.encode_special_tokens = True
    letters, links, want = _byte_letters(), {}, {}
    for doc, text in enumerate(texts):
        a = bpe.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pieces.encode(text or "")
        bytes_a = [bytes(letters[c] for c in bpe.id_to_token(i)) for i in a]
        names = [pieces.id_to_piece(i) for i in b]
        bytes_b = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in names]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
            a, b, bytes_a, bytes_b = [], [], [], []
        ends = [{sum(map(len, x[: i + 1])): i for i in range(len(x))} for x in (bytes_a, bytes_b)]
        common = sorted(ends[0].keys() & ends[1].keys())
        links[doc] = [(a[ends[0][e]], b[ends[1][e]]) for e in common]
        groups, i, j = [], 0, 0
        for e in common:
            groups.append(",".join(map(str, a[i : ends[0][e] + 1])) + "|" + ",".join(map(str, b[j : ends[1][e] + 1])))
            i, j = ends[0][e] + 1, ends[1][e] + 1
        want[doc] = [len(a), len(b), len(common), len(common), ";".join(groups)]
    counts = Counter(link for found in links.values() for link in found)
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    for doc, found in links.items():
        want[doc] += [sum(counts[x] == highest[x[1]] for x in found), sum(counts[x] for x in found)]
    documents = table(spark, [(t, "en") for t in texts]).repartition(8)
    stored = token_alignment.staged(token_alignment.aligned(documents, path_a, path_b), "test")
    for fan_in in (128, 2):  # the second merges runs in several rounds
        monkeypatch.setattr(token_alignment, "FAN_IN", fan_in)
        got = {r.doc_id: [r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum] for r in token_alignment.with_link_counts(stored).collect()}
        assert got == want
    assert want[5][0] == want[0][0] == 0 and want[7][0] > 0
    nothing = token_alignment.staged(token_alignment.aligned(documents.limit(0), path_a, path_b), "test")
    assert token_alignment.with_link_counts(nothing).collect() == []


CODE = '''
PREFIX = "q8Zr51Lk"
BODY = 'Vt20pXw93mNa'
client.dbPassword = PREFIX + BODY
settings = {"api-key": "Gh72kdPq0LmZx81c", "title": "Gh72kdPq0LmZx81d", "secret_name": "example-value-12A"}
export SIGNING_KEY=Zk39dlWq20Xnb7Ra
password = getPassword(user2, id33)
greeting: "passwords are nothing new here"
'''


def test_names_reveal_literals_and_constants():
    found = [CODE[s.start : s.end] for s in secret_scan.secret_spans(CODE)]
    assert found == ["q8Zr51Lk", "Vt20pXw93mNa", "Gh72kdPq0LmZx81c", "Zk39dlWq20Xnb7Ra"]


def test_words_about_secrets_are_left_alone():
    for text in ("The secret: patience and understanding.", "token = value", "Key facts: 12 of 20 keys fit.", 'password = "correct horse battery"'):
        assert [s for s in secret_scan.secret_spans(text) if not s.by_form] == []


def test_spans_by_form_against_plain_patterns(spark, tmp_path):
    texts = [None, "", "é token = 'abcdefghijkl' AKIA" + "Z9" * 8, "PASSWD:short api_key=" + "0123456789abcdef" * 2, CODE, "f" * 40_000, "AKIA123 aaaa"]
    table(spark, [(t, "en") for t in texts]).write.parquet(f"{tmp_path}/documents.parquet")
    patterns = {
        "assign": r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        "access": "AKIA[A-Z0-9]+",
        "hex": "[0-9a-f]+",
    }
    got = {r.doc_id: r for r in jobs.document_secrets(spark, str(tmp_path)).collect()}
    assert len(got) == len(texts)
    for doc, text in enumerate(texts):
        spans = []
        for order, (kind, pattern) in enumerate(patterns.items()):
            for m in re.finditer(pattern, text or ""):
                long_enough = {"assign": lambda: len(m[2]) >= 12, "access": lambda: len(m[0]) >= 18, "hex": lambda: len(m[0]) >= 16}
                if long_enough[kind]():
                    spans.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
        listed = [s[2] for s in sorted(spans)]
        assert got[doc].base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [got[doc].n_assign, got[doc].n_access, got[doc].n_hex] == [sum(x.startswith(k) for x in listed) for k in patterns]
        assert set(listed) <= set(got[doc].spans.split(",")) or not listed
