"""Jobs that build and publish date dimensions."""
