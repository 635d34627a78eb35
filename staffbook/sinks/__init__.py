"""Report folders: the overlap guard, text lines, one ordered file, reading reports back."""
