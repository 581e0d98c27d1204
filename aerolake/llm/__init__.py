"""Training-corpus operators: filtering, deduplication, decontamination, tokenising and sharding of documents."""
