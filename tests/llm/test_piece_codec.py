import os

import pytest
import sentencepiece

from chronodim.llm.piece_codec import ChunkEncoder, encode_and_decode

from tests.llm.conftest import prose

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model():
    return sentencepiece.SentencePieceProcessor(model_file=PATH)


def _ids(data):
    return memoryview(data).cast("I").tolist()


def test_ids_and_text_match_the_library(documents, no_documents, model):
    for r in encode_and_decode(documents).collect():
        ids = model.encode(r.text or "", add_bos=True, add_eos=True)
        assert _ids(bytes(r.piece_ids)) == ids
        assert r.decoded_text == model.decode(ids)
    assert encode_and_decode(no_documents).collect() == []


def test_real_texts_and_a_full_table(spark, small_dir, model):
    texts = [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()]
    with open(PATH, "rb") as file:
        encoder = ChunkEncoder(file.read(), max_chunks=100)
    for text in [*texts, prose(1, 500)]:
        assert _ids(encoder.encode(text)) == model.encode(text)
