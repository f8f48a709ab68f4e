"""Preparing text corpora for language-model training: one module per operator, each usable on any DataFrame."""
