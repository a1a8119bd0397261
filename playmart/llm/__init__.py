"""Preparing large text corpora for language-model training."""
