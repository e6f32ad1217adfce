"""Preparing text for language-model training: operators on whole tables of documents and pages."""
