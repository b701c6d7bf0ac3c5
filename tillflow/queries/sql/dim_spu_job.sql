SELECT id, spu_name, seq FROM current_spus
