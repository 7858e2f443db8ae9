"""Operators that turn raw text, pages, messages and embeddings into training data for language models.

Document operators read the columns ``doc_id`` (an integer) and ``text``. Nothing else in the library depends on this
package.
"""
