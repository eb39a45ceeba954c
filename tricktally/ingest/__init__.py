"""Parse raw log text into rounds, turns and moves, recording a reason for every rejection."""
