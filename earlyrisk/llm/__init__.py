"""Text corpus preprocessing for language-model training.

    url_filter       URL allowlist and blocklist filtering with a Bloom filter cascade
    html_extraction  main-content extraction from web pages with boosted trees over the DOM
    quality_rules    quality filtering with heuristic rules and a calibrated n-gram model
    quality_ranker   Bradley-Terry quality scores with a quantile threshold
    line_dedup       per-site boilerplate line removal
    simhash          near-duplicate detection using pivot distances between fingerprints
    span_dedup       deduplication of repeated sentence spans
    piece_coding     SentencePiece encoding and decoding with a weighted transducer
    packing          sequence packing of related documents using BM25
    neighbours       nearest-neighbour search over embeddings with robustly pruned graphs

Operators that return their input rows preserve all input columns. An input column with
the same name as an output column is overwritten; no other names can collide.
"""
