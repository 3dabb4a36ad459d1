"""Small numpy routines that tasks apply to one file, one tile or one bounded summary."""
