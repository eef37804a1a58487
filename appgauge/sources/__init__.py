"""Readers for the raw inputs. All schemas are explicit; none are inferred from the files."""
