"""Preparing text corpora for language-model training: cleaning, deduplication,
decontamination, mixing and sharding of document tables as Spark jobs."""
