"""Set-at-a-time operators over the register and its request feeds."""
