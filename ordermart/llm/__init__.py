"""Operators for preparing language-model training text: near-duplicate and passage removal,
decontamination, fingerprints, language and quality models, token counts, token files and packing."""
