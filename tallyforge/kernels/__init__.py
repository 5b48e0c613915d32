"""Small numpy routines that tasks apply to one bounded piece of data: a short series, a cell, a batch."""
