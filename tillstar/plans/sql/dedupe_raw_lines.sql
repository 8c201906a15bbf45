SELECT first_src_pos, copies FROM kept
