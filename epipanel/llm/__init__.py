"""Text operators for preparing language-model training corpora."""
