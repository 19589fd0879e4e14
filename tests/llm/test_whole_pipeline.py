"""Packing with token ids, as the corpus pipeline does it.  Texts are made up."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np

from quakelake.llm import packing
from quakelake.llm.staging import staged

from test_text_operators import DDL, prose


def test_sequences_hold_every_document_whole(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", "one", "one", *(prose(i, 20 + 40 * i) for i in range(60)), prose(3, 9000)]
    rows = [(i // 2, t, "en", "s", "x") for i, t in enumerate(texts)]  # ids repeat, as copies in a mix do
    pieces = packing.in_turn(packing.token_pieces(spark.createDataFrame(rows, DDL).repartition(5), path))
    packed = packing.packed_where_made(staged(pieces, "test"))
    got = packed.toPandas()
    encoder = packing.byte_bpe(path)
    tokens = [encoder.encode(t or "") + [2] for t in texts]
    assert got["length"].sum() == sum(map(len, tokens))
    for _, group in got.sort_values("offset").groupby("sequence_id"):
        assert (group["offset"].to_numpy() == np.concatenate([[0], np.cumsum(group["length"])[:-1]])).all()
        assert group["length"].sum() <= 1024
    assert got["sequence_id"].nunique() <= 1.1 * sum(map(len, tokens)) / 1024 + 1
    whole = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in packing.sequences(packed).collect()}
    found = Counter()
    for r in got.itertuples():
        assert (whole[r.sequence_id][r.offset : r.offset + r.length] == np.frombuffer(r.ids, "<u4")).all()
        found[r.doc_id, r.piece, r.ids] += 1
    want = Counter()
    for i, ids in enumerate(tokens):
        cuts = [0, *range(len(ids) % 1024 or 1024, len(ids) + 1, 1024)]
        want.update((i // 2, n, np.array(ids[a:b], "<u4").tobytes()) for n, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)))
    assert found == want
