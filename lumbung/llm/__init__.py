"""Operators that turn raw text and chat tables into language-model training data."""
