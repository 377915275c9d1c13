"""Encoding with a model that has no pieces for single bytes."""

from __future__ import annotations

import numpy as np
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as model_format

from searchtide.llm.sentence_pieces import encode_texts


def small_model() -> bytes:
    """A model written by hand: three marks and six pieces, no byte pieces."""
    model = model_format.ModelProto()
    kinds = model_format.ModelProto.SentencePiece
    marks = [("<unk>", kinds.UNKNOWN), ("<s>", kinds.CONTROL), ("</s>", kinds.CONTROL)]
    for rank, (piece, kind) in enumerate(marks + [(p, kinds.NORMAL) for p in ("▁a", "ab", "▁", "a", "b", "c")]):
        model.pieces.add(piece=piece, score=-float(rank), type=kind)
    model.trainer_spec.model_type = model_format.TrainerSpec.BPE
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.remove_extra_whitespaces = False
    return model.SerializeToString()


def test_unknown_characters_keep_their_places(spark, out_dir):
    path = f"{out_dir}/small.model"
    with open(path, "wb") as f:
        f.write(small_model())
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = ["ab ßé c日a", "日", "abc", " a  b ", "", None]
    rows = encode_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        ids, ends = (np.frombuffer(bytes(r[c]), "<u4").tolist() for c in ("ids", "piece_ends"))
        assert ids == library.encode(text, add_bos=True, add_eos=True)
        pieces = library.encode(text, return_type="proto").pieces
        assert ends == [0, *(p.end for p in pieces), len(text.encode())]
