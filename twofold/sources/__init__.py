"""Readers and writers: corpora, documents, saved runs, SequenceFiles, text."""
