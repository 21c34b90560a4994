"""Text corpus preprocessing for LLM training. The rest of the library does not depend on it.

================== =========================================================================
``quotation``      chat thread ordering by reply, quote attribution and quote removal
``licenses``       license notice and text detection by Dice similarity to templates
``neighbours``     nearest neighbour search using a block join of int8 dot products
``tokenization``   SentencePiece encoding by streaming Viterbi search, and decoding
``site_templates`` main text extraction from web pages by removing site boilerplate
``decontamination`` detection of passages that overlap with a benchmark
``sharding``       splitting into contiguous shards of equal byte size
``quality``        document quality scoring with a conditional random field over lines
``jaccard``        near-duplicate detection using R-trees over count vectors
``language``       language identification with a byte-level recurrent network
``search``         top-k BM25 retrieval, pruned by vector norms
``packing``        training sequence packing by vector best-fit
``alignment``      token alignment and id co-occurrence counts for two tokenizers
================== =========================================================================

``queries`` applies each module to the corpus tables in a directory.
"""
