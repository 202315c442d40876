"""Operators for preparing text corpora: similarity joins, classifiers,
decontamination, language identification, personal data, packing, archives."""
