"""Text corpus preparation for language model training.

- `warc`, `html_text`: read ZIP-packaged web archives and extract visible text from their pages.
- `quality`, `toxicity`: train classifiers on labelled documents and score the full corpus.
- `jaccard_join`, `substring_dedup`: detect near-duplicate documents and duplicate substrings.
- `graph_search`, `threshold_search`: run approximate and exact similarity search on embeddings.
- `mixing`, `pieces`: mix sources to target weights and tokenize text into SentencePiece IDs.
- `jobs`: run each of these as a prebuilt job over a directory of input tables.

Nothing else in the library depends on this package.
"""
