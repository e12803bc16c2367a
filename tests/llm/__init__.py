"""Tests for the corpus operators. All texts, chats, URLs and vectors built by these tests are synthetic."""
