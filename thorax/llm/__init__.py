"""Jobs that turn raw text, web pages, messages and vectors into language-model
training data: filtering, deduplication, decontamination, extraction, sharding
and packing. Every module holds one operator over DataFrames; ``jobs`` applies
them to the tables of a folder."""
