from tonemill.cli import main

raise SystemExit(main())
