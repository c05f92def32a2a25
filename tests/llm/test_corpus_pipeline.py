"""The stages in a row over texts made up for the test."""

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    prose = lambda tag, n=80: " ".join(f"{tag}{i}" + "." * (i % 10 == 9) for i in range(n))
    shared = prose("shared", 60)
    line = "This line stands in many of the documents."
    rows = [(i, prose(f"w{i}x"), "en", "s", 0) for i in range(20)]
    rows += [(100 + i, prose(f"v{i}x") + "\n" + line, "en", "s", 0) for i in range(4)]
    rows += [(200 + i, prose(f"u{i}x", 200) + "\n" + shared, "en", "s", 0) for i in range(2)]
    rows += [(300 + i, prose("copy", 120) + f" end{i}.", "en", "s", 0) for i in range(3)]
    rows += [(400, "junk$$$ " * 80, "en", "s", 0), (401, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    tables = [docs]
    for _, stage in corpus_pipeline.STAGES:
        tables.append(stage(spark, tables[-1], str(tmp_path)))
    texts = [{r.doc_id: r.text for r in t.collect()} for t in tables[:5]]
    assert all(t.columns == docs.columns for t in tables[:5])
    assert set(texts[0]) - set(texts[1]) == {400, 401}
    assert [line in texts[2][100 + i] for i in range(4)] == [False, False, False, True]
    assert set(texts[2]) - set(texts[3]) == {301, 302}
    assert not any("shared30" in t for t in texts[4].values())
    assert all(texts[4][i] == texts[0][i] for i in range(20))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(texts[4])
    assert all(len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32 for r in packed)
    ids = defaultdict(bytes)
    for r in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        ids[r.doc_id] += r.ids
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert {i: tokenizer.decode(np.frombuffer(x, "<u4")[:-1].tolist(), skip_special_tokens=False) for i, x in ids.items()} == texts[4]
