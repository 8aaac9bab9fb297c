"""Operators for preparing language-model training data.

Each module holds one operator on DataFrames and the job that applies it to
the tables under a base folder:

    sharding        equal shards that all match the source mixture
    credentials     credential scan with learned format automata
    near_duplicates edit-sensitive near-duplicate classes
    language        language identification with bit-sliced n-gram filters
    decontaminate   benchmark passages found by BM25 and verified
    toxicity        convolutional text classifier
    chat            conversations formatted under one template with a loss mask
    mixing          source weights met by Poisson replication
    vector_search   exact top-k inner products by branch and bound
    url_rules       allow and block rules for page addresses
"""
