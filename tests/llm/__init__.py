"""Tests for the corpus operators. All texts, pages and credentials in these tests are synthetic."""
