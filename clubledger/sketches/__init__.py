"""Fast approximations using fixed-size, mergeable sketches. Every row is scanned, but only sketches are shuffled."""
