"""Corpus preparation for language-model training: operators over documents."""
