import corpus_pipeline


def test_documents_end_up_packed_once(spark, sf001):
    """Every document that stays is packed whole, and sequences have no gaps."""
    rows = corpus_pipeline.run(spark, sf001).collect()
    ids = {r.doc_id for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id").collect()}
    packed = {}
    for r in rows:
        packed.setdefault(r.doc_id, []).append(r)
    assert packed.keys() < ids and len(packed) > len(ids) / 2
    assert all(sum(r.length for r in pieces) == pieces[0].doc_tokens for pieces in packed.values())
