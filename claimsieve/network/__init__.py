"""The network of providers linked by shared members, through which fraud tends to spread."""
