"""Operators that turn raw text documents into language-model training data."""
