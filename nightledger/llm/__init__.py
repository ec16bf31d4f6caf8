"""Operators that prepare text corpora for training language models: quality scoring,
near-duplicate and repeated-passage removal, benchmark decontamination, redaction of
personal data, source mixing, web archives, language-model scoring and transcripts."""
