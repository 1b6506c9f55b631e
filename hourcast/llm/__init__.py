"""Operators that turn raw text into training data for language models."""

from hourcast.session import pickle_module_by_value

pickle_module_by_value(__name__)
